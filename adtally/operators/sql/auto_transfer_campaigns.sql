-- Active, started, auto-funded campaigns as of 2024-03-01 with their organization.
SELECT o.org_id, o.name AS org_name, o.crm_id, c.campaign_id, c.name AS campaign_name,
       c.external_id AS campaign_external_id, c.listing_id, c.auto_transfer_amount
FROM campaigns c JOIN organizations o ON o.org_id = c.org_id
WHERE c.active IS TRUE AND c.auto_transfer_enabled IS TRUE
  AND c.start_date <= TIMESTAMP '2024-03-01 00:00:00'
  AND (c.end_date IS NULL OR c.end_date <= TIMESTAMP '2024-03-01 00:00:00')
ORDER BY o.org_id
