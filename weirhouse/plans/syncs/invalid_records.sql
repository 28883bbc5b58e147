-- The dead letters without their JSON, whose spelling SQL cannot state.
SELECT
    service, page_id, position, run_id, org_id, object_name,
    'missing required field: id or organisation_id' AS reason
FROM typed_records
WHERE is_final AND NOT is_valid
