"""Registry of all jobs in the library, grouped by category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from weirhouse.plans.chat import activity, deliveries, supervision
from weirhouse.plans.clients import clusters, match_model, matching, totals
from weirhouse.plans.landing import browse, rebuild, rewrite
from weirhouse.plans.quality import profiles, relations, source_values
from weirhouse.plans.runs import audit, monitoring, retention
from weirhouse.plans.sales import history, revenue, win_scores
from weirhouse.plans.syncs import (
    changes,
    chat,
    cursors,
    everything,
    extracts,
    marks,
    objects,
    outcomes,
)
from weirhouse.plans.views import catalog, curated
from weirhouse.streaming import (
    bounded_dedup,
    counters,
    crm_pages,
    live_chat,
    pause_resume,
    realtime,
    timeline_feed,
)

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Object syncs": (
        everything.sync_all_and_verify,
        outcomes.sync_run_outcomes,
        objects.bulk_export_sync,
        objects.bulk_sync_restart,
        objects.crm_full_sync,
        objects.crm_incremental_sync,
        crm_pages.crm_sync_resume,
        objects.legacy_pages_sync,
        objects.record_dead_letters,
        extracts.bulk_capped_extract,
        extracts.bronze_default_fill,
    ),
    "Marks and changes": (
        marks.crm_sync_marks,
        marks.crm_sync_plan,
        marks.crm_modified_since,
        marks.crm_missed_changes,
        changes.crm_run_change_counts,
        changes.crm_refresh_reconcile,
        cursors.crm_cursor_chain_check,
    ),
    "Chat syncs": (
        chat.chat_history_backfill,
        chat.chat_backfill_resume,
        chat.chat_directory_sync,
        chat.chat_message_merge,
        chat.bronze_compaction,
        chat.chat_catch_up,
        chat.chat_stream_recover,
    ),
    "Live streams": (
        live_chat.chat_stream_end_to_end,
        realtime.chat_realtime_ingest,
        pause_resume.chat_realtime_pause_resume,
        realtime.stream_dead_letters,
        counters.stream_message_counts,
        counters.stream_hourly_messages,
        counters.stream_channel_marks,
        bounded_dedup.stream_bounded_dedup,
        timeline_feed.stream_timeline_feed,
        crm_pages.stream_company_revenue,
    ),
    "Webhook endpoint": (
        deliveries.webhook_signature_check,
        deliveries.webhook_routing,
        deliveries.stream_backlog_size,
        deliveries.approx_delivery_latency,
    ),
    "Curated views": (
        curated.deal_overview,
        curated.client_360_deals,
        curated.compliance_timeline,
        catalog.view_catalog,
    ),
    "Deals": (
        revenue.deal_stage_revenue,
        revenue.deal_line_item_check,
        history.deal_version_history,
        history.deal_weekly_snapshots,
        win_scores.deal_win_scores,
    ),
    "Clients": (
        totals.client_360_account_totals,
        totals.account_service_summary,
        matching.account_name_match_report,
        matching.client_match_by_domain,
        matching.fuzzy_client_match,
        matching.contact_cross_match,
        clusters.client_identity_clusters,
        match_model.client_match_model,
    ),
    "Chat reports": (
        activity.chat_file_rows,
        activity.chat_reaction_rows,
        activity.message_kind_counts,
        activity.chat_user_activity,
        activity.chat_threads,
        activity.timeline_newest_messages,
        supervision.compliance_search,
        supervision.chat_message_edits,
        supervision.realtime_gap_audit,
    ),
    "Data quality": (
        profiles.inspect_table,
        profiles.table_profile,
        profiles.table_sample,
        profiles.bronze_version_counts,
        profiles.approx_key_counts,
        source_values.coercion_report,
        source_values.best_effort_time_parse,
        source_values.bulk_header_drift,
        relations.dangling_references,
    ),
    "Runs": (
        monitoring.run_statistics,
        monitoring.run_list,
        monitoring.active_stream_runs,
        monitoring.crash_recovery_plan,
        monitoring.sync_health,
        audit.run_audit_trail,
        audit.run_state_durations,
        audit.run_transition_check,
        retention.run_history_purge,
    ),
    "Landing zone": (
        browse.landed_file_listing,
        browse.landed_file_preview,
        browse.chat_landing_paths,
        rewrite.landed_files_reload,
        rebuild.lake_rebuild_from_landing,
        rewrite.realtime_file_compaction,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
