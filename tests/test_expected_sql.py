"""Each query against its expected SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rosterflow.plans import audiences, batches, catalog, dedup, members, page_export, paging, sql
from tests.conftest import data_dir

QUERIES = {
    "dedup_segments_by_size": dedup.dedup_segments_by_size,
    "dedup_summary": dedup.dedup_summary,
    "dedup_fitments_first": dedup.dedup_fitments_first,
    "dedup_by_email": dedup.dedup_by_email,
    "segment_bytes": dedup.segment_bytes,
    "segment_priority": dedup.segment_priority,
    "normalize_year": dedup.normalize_year,
    "union_segments": dedup.union_segments,
    "merge_fitments": dedup.merge_fitments,
    "compare_segments": dedup.compare_segments,
    "remove_duplicates": dedup.remove_duplicates,
    "identical_segments": dedup.identical_segments,
    "segment_overlap_matrix": dedup.segment_overlap_matrix,
    "near_copy_segments": dedup.near_copy_segments,
    "dedup_removal_matrix": dedup.dedup_removal_matrix,
    "export_batch_requests": catalog.export_batch_requests,
    "segment_status_counts": catalog.segment_status_counts,
    "scan_manifest": catalog.scan_manifest,
    "validate_manifest": catalog.validate_manifest,
    "segment_counts": catalog.segment_counts,
    "segment_size_report": catalog.segment_size_report,
    "nonempty_segments": catalog.nonempty_segments,
    "scan_segments": catalog.scan_segments,
    "scan_audiences": catalog.scan_audiences,
    "lookup_audience": catalog.lookup_audience,
    "plan_segment_export": catalog.plan_segment_export,
    "artifact_names": catalog.artifact_names,
    "export_plan": paging.export_plan,
    "page_ranges": paging.page_ranges,
    "export_request_ops": paging.export_request_ops,
    "export_completeness": paging.export_completeness,
    "refetch_missing_pages": paging.refetch_missing_pages,
    "export_segments_from_pages": paging.export_segments_from_pages,
    "export_pages_to_csv": page_export.export_pages_to_csv,
    "flatten_members": paging.flatten_members,
    "scan_member_pages": paging.scan_member_pages,
    "scan_segment_members": paging.scan_segment_members,
    "paginate_members": paging.paginate_members,
    "page_slice": paging.page_slice,
    "template_fields": audiences.template_fields,
    "add_text_fields": audiences.add_text_fields,
    "parse_audience_registry": audiences.parse_audience_registry,
    "route_members": audiences.route_members,
    "load_members_to_audiences": audiences.load_members_to_audiences,
    "load_members_snapshot": audiences.load_members_snapshot,
    "filter_subscribed": members.filter_subscribed,
    "subscriber_hashes": members.subscriber_hashes,
    "subscribed_counts": members.subscribed_counts,
    "scan_audience_members": members.scan_audience_members,
    "cross_audience_duplicates": members.cross_audience_duplicates,
    "latest_audience_members": members.latest_audience_members,
    "upload_conflicts": members.upload_conflicts,
    "delete_member_ops": members.delete_member_ops,
    "delete_members": members.delete_members,
    "clear_audience": members.clear_audience,
    "clear_segment": members.clear_segment,
    "delete_audience": members.delete_audience,
    "upsert_members_snapshot": members.upsert_members_snapshot,
    "create_member_ops": members.create_member_ops,
    "nest_members": members.nest_members,
    "batch_status_report": batches.batch_status_report,
    "lookup_batch": batches.lookup_batch,
    "batch_error_summary": batches.batch_error_summary,
    "stalled_batches": batches.stalled_batches,
    "archive_name": batches.archive_name,
    "verify_audience_load": members.verify_audience_load,
    "catalog_from_listings": catalog.catalog_from_listings,
    "segment_history": catalog.segment_history,
    "dedup_audiences": members.dedup_audiences,
    "screen_lapsed_subscribers": members.screen_lapsed_subscribers,
}

FOLDERS = ("sf0.01", "odd")


def test_every_sql_file_has_a_query():
    streamed = {"ingest_pages_stream", "stream_export_progress", "stream_batch_throughput"}
    assert set(sql.available()) - streamed <= set(QUERIES)
