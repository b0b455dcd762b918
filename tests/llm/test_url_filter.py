import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberdesk.llm.queries import SITE_RULES, url_verdicts
from emberdesk.llm.url_filter import (
    BLOCKLIST_RULES,
    GlobAutomaton,
    canonicalize_url,
    filter_urls,
    site_rules,
)
from emberdesk.specifications import sql_for
from tests.support import as_rows, assert_same_rows, make_df

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def matches_glob(glob: str, text: str) -> bool:
    tokens = re.findall(r"\\.|\*\*|.", glob)
    return bool(
        re.fullmatch(
            "".join(GLOB_TO_REGEX.get(t, re.escape(t[-1])) for t in tokens), text
        )
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.integers(0, 130),
    st.lists(st.text("ab/é*?\\", max_size=7), max_size=30),
    st.lists(st.text("abc/é*", max_size=8), max_size=20),
)
def test_automaton_matches_regex_across_machine_word_boundaries(padding, globs, texts):
    globs = ["z" * padding, *globs]
    expected = [
        next((n for n, g in enumerate(globs) if matches_glob(g, text)), -1)
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


def run_verdicts_sql(source_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{source_dir}/pages.parquet'")
        result = connection.sql(sql_for(url_verdicts))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def test_verdicts_match_reference_sql_on_sample_data(spark, medium):
    assert_same_rows(url_verdicts(spark, medium), run_verdicts_sql(medium))


# Synthetic URLs mapped to their expected host, path, rule and verdict.
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://ORG/": ("org", "/", "org/", "allow"),
    "http://a.org": ("a.org", "", None, "allow"),
    "http://a.org?x=/es/": ("a.org", "", None, "allow"),
    "http://borg/": ("borg", "/", None, "allow"),
    "http://É.Example.ORG/es/#x": ("É.example.org", "/es/", "example.org/es/", "block"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/12\n3": (
        "example.org",
        "/en/12\n3",
        "example.org/en/1",
        "block",
    ),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.net/x.com/de/?u=://b.org/": ("a.net", "/x.com/de/", None, "allow"),
    "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "http://big-casino.net": ("big-casino.net", "", "gambling", "block"),
    "http://roads.net/casino.html": ("roads.net", "/casino.html", None, "allow"),
    f"x://a.net/{'a' * 50_000}.zip": (
        "a.net",
        f"/{'a' * 50_000}.zip",
        "binary",
        "block",
    ),
    "ftp://files.test": ("files.test", "", "test", "block"),
    "ftp://files.tests/": ("files.tests", "/", None, "allow"),
}


def test_handles_edge_case_and_duplicate_urls(spark):
    pages_df = make_df(spark, zip([*CASES, *CASES]), "url string").withColumn(
        "rule", F.lit(1)
    )
    rules = [*SITE_RULES, *site_rules(("block", "test", "")), *BLOCKLIST_RULES]
    rows = as_rows(filter_urls(pages_df, rules, canonical=False))
    assert len(rows) == 2 * len(CASES)
    assert {
        r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows
    } == CASES


# Synthetic obfuscated URLs mapped to their canonical form and the rule it matches.
OBFUSCATED_URLS = {
    None: ("", None),
    "http://a.org": ("a.org/", "org/"),
    "http://example.org:80/es/": ("example.org/es/", "example.org/es/"),
    "http://EXAMPLE.org./%65s/a+b": ("example.org/es/a+b", "example.org/es/"),
    "http://a.com/fr/..//de/.": ("a.com/de/", "com/de/"),
    "http://a.com/../../de/x/..": ("a.com/de/", "com/de/"),
    "http://guest@%43asino.net": ("casino.net/", "gambling"),
    "http://casino.fan@a.net/": ("a.net/", None),
    "http://[::1]:8080/setup%2Eexe": ("[::1]/setup.exe", "binary"),
    f"http://a.com/{'x/../' * 20_000}de/": ("a.com/de/", "com/de/"),
}


def test_obfuscated_urls_do_not_bypass_rules(spark):
    rows = as_rows(
        filter_urls(
            make_df(spark, zip(OBFUSCATED_URLS), "url string"),
            [*SITE_RULES, *BLOCKLIST_RULES],
        )
    )
    assert {
        row["url"]: (row["judged_as"], row["rule"]) for row in rows
    } == OBFUSCATED_URLS


def test_canonicalize_url_tolerates_invalid_escapes_and_keeps_encoded_slash_in_host():
    assert canonicalize_url("a.org%2F.b.net/%zz%ff%") == "a.org%2f.b.net/%zz\ufffd%"


def test_site_rule_matching_raw_url_takes_precedence(spark, tmp_path):
    urls = [*CASES, *OBFUSCATED_URLS]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    rows = as_rows(url_verdicts(spark, str(tmp_path)))
    assert_same_rows(rows, run_verdicts_sql(str(tmp_path)))
    actual = {urls[row["page_id"]]: (row["rule"], row["verdict"]) for row in rows}
    assert actual["http://a.com/fr/..//de/."] == ("com/fr/", "allow")
    assert actual["http://example.org:80/es/"] == (None, "block")


def test_handles_empty_input_and_empty_rules(spark):
    assert filter_urls(make_df(spark, [], "url string"), SITE_RULES).isEmpty()
    verdicts_df = filter_urls(
        make_df(spark, [("http://a.org/",)], "url string"), [], default="block"
    )
    assert verdicts_df.first()["verdict"] == "block"
