-- uses: readable_counts
SELECT deployment, postcode, window_start, window_end, view_count, committed_at AS updated_at
FROM readable_counts
QUALIFY row_number() OVER (PARTITION BY deployment, postcode, window_start, window_end
                           ORDER BY view_count DESC, committed_at) = 1
