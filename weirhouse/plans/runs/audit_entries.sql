-- The audit entries of the current release.
SELECT * EXCLUDE (legacy) FROM all_audit_entries WHERE NOT legacy
