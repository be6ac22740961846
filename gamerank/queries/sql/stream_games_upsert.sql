WITH ${current_deliveries}
SELECT site, * EXCLUDE (site, received_at) FROM delivered
