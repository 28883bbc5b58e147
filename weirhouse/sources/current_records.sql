-- The last valid record of each object, tenant and id.
SELECT *
FROM typed_records
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY service, object_name, org_id, id ORDER BY page_id DESC, position DESC
) = 1
