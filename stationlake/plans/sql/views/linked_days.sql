-- Current days under the ids of the stations linked to them.
SELECT * FROM links JOIN current_days USING (ghcn_id)
