SELECT delivery_id, org_id, verdict FROM verified_requests
