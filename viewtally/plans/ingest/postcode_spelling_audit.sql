-- uses: valid_views
SELECT canonical_postcode, count(*) AS view_count, count(DISTINCT postcode) AS spellings,
       count(*) FILTER (postcode != canonical_postcode) AS variant_views,
       regexp_full_match(canonical_postcode, '[A-Z]{1,2}[0-9][A-Z0-9]?') AS well_formed
FROM (SELECT postcode, translate(trim(postcode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                 AS canonical_postcode
      FROM valid_views)
GROUP BY 1
