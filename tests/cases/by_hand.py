"""Pure-Python helpers that build case histories for computing expected results."""

from collections import defaultdict

from tests.support import read_table_rows

ORIGIN = "area_usuario_inicio_id"
DESTINATION = "area_usuario_destino_id"


def undeleted_moves(source: str) -> list[dict]:
    moves = read_table_rows(source, "movimento_processo")
    return [move for move in moves if move["excluido"] not in (None, 1)]


def case_histories(source: str) -> list[list[dict]]:
    """Return each case's non-deleted, timestamped moves in chronological order."""
    valid_moves = [
        move
        for move in undeleted_moves(source)
        if move["processo_id"] and move["data_hora"]
    ]
    moves_by_case = defaultdict(list)
    for move in sorted(
        valid_moves, key=lambda move: (move["data_hora"], move["move_id"])
    ):
        moves_by_case[move["processo_id"]].append(move)
    return list(moves_by_case.values())
