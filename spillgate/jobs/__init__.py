"""The jobs. Each is a function of a session and a data folder, and runs from the command line by its name."""

from spillgate.jobs.applications.batches import (
    deliveries_configured_apps,
    deliveries_resume_from_commits,
    deliveries_routed_backfill,
    reprocess_from_timestamp,
)
from spillgate.jobs.applications.downstream import (
    assign_output_partitions,
    daily_quality_gate,
    sink_refusal_capture,
    upsert_delivery_snapshot,
)
from spillgate.jobs.applications.relay import outbox_relay_end_to_end
from spillgate.jobs.applications.restricted import deliveries_refusal_policy_stream
from spillgate.jobs.applications.streams import (
    collect_dead_letters,
    deliveries_fail_fast_stream,
    deliveries_fixed_dlq_stream,
    deliveries_on_live_broker,
    deliveries_policy_per_phase_stream,
    deliveries_publisher_stream,
    deliveries_restart_with_dlq,
    deliveries_routed_stream,
    manifests_nested_stream,
)
from spillgate.jobs.estimates.dry_run import sampled_dry_run
from spillgate.jobs.estimates.summaries import (
    approx_affected_keys,
    approx_hot_keys,
    approx_value_size_quantiles,
)
from spillgate.jobs.failures.causes import failure_message_patterns, retry_chain_roots
from spillgate.jobs.letters.hand_over import dead_letter_export_import
from spillgate.jobs.letters.ordering import (
    replay_order_groups,
    retry_backoff_schedule,
    superseded_dead_letters,
)
from spillgate.jobs.letters.reading import (
    dead_letter_backlog_age,
    dead_letter_examples,
    lost_letter_audit,
    read_dead_letters,
    salvage_wrapped_letters,
)
from spillgate.jobs.letters.replay import repair_and_replay, replay_dead_letters
from spillgate.jobs.letters.upkeep import dead_letter_retention_purge, split_default_dlq
from spillgate.jobs.live.breaker import stream_circuit_breaker
from spillgate.jobs.live.counters import (
    stream_failure_rate_alerts,
    stream_hourly_outcomes,
)
from spillgate.jobs.live.incidents import stream_failure_incidents
from spillgate.jobs.live.lateness import stream_late_record_quarantine
from spillgate.jobs.live.manifests import manifests_await_bookings_stream
from spillgate.jobs.live.registry import stream_letter_registry_upsert
from spillgate.jobs.live.resends import stream_drop_resends
from spillgate.jobs.live.triage import stream_triage_deadline
from spillgate.jobs.live.unresolved import stream_unresolved_keys
from spillgate.jobs.models.clusters import failure_cause_clusters
from spillgate.jobs.models.tires import missing_tires_model
from spillgate.jobs.models.verdicts import triage_verdict_model
from spillgate.jobs.offsets.commits import commit_delay, commit_rewinds, consumer_lag
from spillgate.jobs.offsets.log_upkeep import (
    compact_booking_log,
    partition_offset_audit,
)
from spillgate.jobs.quality.diagnosis import (
    all_rule_violations,
    malformed_value_reasons,
    payload_schema_drift,
)
from spillgate.jobs.quality.impact import (
    rekey_collisions,
    tire_threshold_impact,
    tires_by_destination,
)
from spillgate.jobs.quality.senders import (
    failure_rate_anomalies,
    producer_failure_scorecard,
    time_to_recovery,
    top_failing_trucks,
)
from spillgate.jobs.records.raw import (
    decode_records,
    decode_with_coercion,
    record_outcomes,
    stage_funnel,
)
from spillgate.jobs.records.typed import (
    encode_records,
    guarded_user_functions,
    validate_typed_bookings,
)
from spillgate.jobs.routing.bookings import (
    dead_letter_headers,
    dead_letter_routes,
    destination_counts,
)
from spillgate.jobs.routing.reports import (
    custom_resolver,
    dlq_fallback_delivery,
    route_reported_failures,
)
from spillgate.jobs.routing.rule_sets import (
    route_by_rule_table,
    rule_change_impact,
    rule_usage_audit,
)

__all__ = [
    "deliveries_resume_from_commits",
    "deliveries_configured_apps",
    "deliveries_routed_backfill",
    "reprocess_from_timestamp",
    "assign_output_partitions",
    "daily_quality_gate",
    "upsert_delivery_snapshot",
    "sink_refusal_capture",
    "deliveries_routed_stream",
    "deliveries_fixed_dlq_stream",
    "deliveries_publisher_stream",
    "deliveries_fail_fast_stream",
    "deliveries_policy_per_phase_stream",
    "deliveries_restart_with_dlq",
    "collect_dead_letters",
    "deliveries_on_live_broker",
    "deliveries_refusal_policy_stream",
    "outbox_relay_end_to_end",
    "manifests_nested_stream",
    "manifests_await_bookings_stream",
    "sampled_dry_run",
    "approx_affected_keys",
    "approx_hot_keys",
    "approx_value_size_quantiles",
    "failure_message_patterns",
    "retry_chain_roots",
    "dead_letter_export_import",
    "retry_backoff_schedule",
    "superseded_dead_letters",
    "replay_order_groups",
    "read_dead_letters",
    "salvage_wrapped_letters",
    "dead_letter_examples",
    "dead_letter_backlog_age",
    "lost_letter_audit",
    "replay_dead_letters",
    "repair_and_replay",
    "split_default_dlq",
    "dead_letter_retention_purge",
    "stream_hourly_outcomes",
    "stream_failure_rate_alerts",
    "stream_drop_resends",
    "stream_late_record_quarantine",
    "stream_circuit_breaker",
    "stream_letter_registry_upsert",
    "stream_triage_deadline",
    "stream_failure_incidents",
    "stream_unresolved_keys",
    "failure_cause_clusters",
    "missing_tires_model",
    "triage_verdict_model",
    "consumer_lag",
    "commit_rewinds",
    "commit_delay",
    "partition_offset_audit",
    "compact_booking_log",
    "all_rule_violations",
    "malformed_value_reasons",
    "payload_schema_drift",
    "rekey_collisions",
    "tire_threshold_impact",
    "tires_by_destination",
    "producer_failure_scorecard",
    "top_failing_trucks",
    "failure_rate_anomalies",
    "time_to_recovery",
    "decode_records",
    "decode_with_coercion",
    "record_outcomes",
    "stage_funnel",
    "encode_records",
    "validate_typed_bookings",
    "guarded_user_functions",
    "dead_letter_routes",
    "dead_letter_headers",
    "destination_counts",
    "route_reported_failures",
    "custom_resolver",
    "dlq_fallback_delivery",
    "route_by_rule_table",
    "rule_usage_audit",
    "rule_change_impact",
]
