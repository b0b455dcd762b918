"""Registry of the jobs exposed by the CLI, keyed by name."""

from emberdesk.plans.cases import (
    audit,
    clients,
    flow,
    history,
    report,
    staging,
    stays,
    views,
    workload,
)
from emberdesk.plans.cases import models as case_models
from emberdesk.plans.feeds import files, lines, loads, periods, quality
from emberdesk.plans.fires import (
    bulletins,
    estimates,
    exports,
    grids,
    municipalities,
    places,
    proximity,
)
from emberdesk.plans.fires import models as fire_models
from emberdesk.plans.gazette import acts, calendar, search
from emberdesk.plans.imagery import burns, catalogue, layers, scenes
from emberdesk.streaming import cases as case_streams
from emberdesk.streaming import feeds as feed_streams
from emberdesk.streaming import fires as fire_streams

_JOBS = (
    loads.load_hotspots_annual,
    loads.load_hotspots_monthly,
    loads.load_hotspots_daily,
    loads.rebuild_hotspot_history,
    loads.hotspot_load_audit,
    loads.backfill_missing_periods,
    loads.replace_hotspot_year,
    loads.compact_hotspot_table,
    files.extract_yearly_archives,
    files.inspect_feed_files,
    files.scan_feed_files,
    files.fetch_feed_files,
    lines.validate_hotspot_lines,
    lines.append_new_hotspots,
    periods.hotspot_period_coverage,
    quality.reconcile_daily_and_monthly_feeds,
    quality.feed_key_conflicts,
    quality.feed_arrival_delay,
    quality.feed_column_profile,
    quality.state_filter_losses,
    quality.resent_feed_files,
    quality.misplaced_hotspots,
    exports.hotspot_clustered_lookup,
    exports.export_hotspot_points,
    exports.publish_hotspots_to_database,
    exports.sync_hotspot_map_database,
    bulletins.hotspot_daily_bulletin,
    bulletins.hotspot_biome_rollup,
    bulletins.hotspot_top_municipalities,
    bulletins.hotspot_monthly_anomaly,
    bulletins.hotspot_burning_streaks,
    bulletins.satellite_coverage_gaps,
    grids.hotspot_density_grids,
    grids.recurrent_fire_cells,
    grids.dense_fire_zones,
    proximity.cross_satellite_confirmation,
    proximity.new_ignitions,
    proximity.fire_events,
    places.hotspots_in_zones,
    places.nearest_hotspots_to_sites,
    municipalities.match_hotspot_municipalities,
    municipalities.fires_and_cases_by_municipality,
    municipalities.hotspots_before_case_opening,
    estimates.approx_burned_cells,
    estimates.approx_hottest_cells,
    estimates.hotspot_inspection_sample,
    fire_models.fill_missing_biome,
    fire_models.forecast_monthly_hotspots,
    fire_models.cell_fire_risk,
    fire_models.brigade_base_clusters,
    report.case_routing_report,
    report.refresh_case_report,
    report.export_case_report,
    views.case_entry_and_exit,
    views.case_area_milestones,
    views.case_current_status,
    views.case_previous_status,
    views.case_primary_client,
    views.case_catalog,
    views.case_movement_history,
    staging.stage_case_database,
    staging.snapshot_case_system,
    audit.movement_log_audit,
    audit.repeated_movements,
    audit.case_reference_integrity,
    stays.area_dwell_times,
    stays.approx_status_wait_quantiles,
    stays.unit_visits,
    stays.unit_turnaround_by_type,
    stays.unit_stay_survival,
    stays.open_case_aging,
    history.case_status_intervals,
    history.case_changes_between_dates,
    workload.area_monthly_backlog,
    workload.user_monthly_workload,
    workload.approx_cases_per_area,
    flow.area_handover_matrix,
    flow.area_routing_rank,
    flow.area_usual_routes,
    flow.unit_reach_probability,
    flow.case_route_variants,
    flow.unusual_case_routes,
    clients.client_case_portfolio,
    clients.related_case_groups,
    case_models.predict_unit_turnaround,
    case_models.classify_case_family,
    case_models.predict_next_area,
    acts.gazette_daily_acts,
    calendar.gazette_collection_calendar,
    search.gazette_case_mentions,
    search.search_gazette_acts,
    catalogue.imagery_metadata_harvest,
    catalogue.imagery_scene_download,
    scenes.imagery_scene_processing,
    layers.publish_imagery_layers,
    burns.map_burn_scars,
    burns.fetch_scenes_for_fires,
    feed_streams.stream_hotspot_files,
    feed_streams.stream_daily_monthly_confirmation,
    fire_streams.stream_hotspot_hourly_counts,
    fire_streams.stream_fire_alert_episodes,
    case_streams.stream_case_positions,
    case_streams.stream_unit_deadlines,
)

JOBS = {job.__name__: job for job in _JOBS}
