-- uses: judged_views
SELECT strftime(arrived_at, '%Y-%m-%d--%H') AS hour_folder, event_line AS line_text
FROM judged_views
