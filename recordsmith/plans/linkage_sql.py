"""Reference SQL (DuckDB dialect) for the set-based inspection jobs, used to test them.

Pair scores and representatives are iterative or need string alignment; they
are tested against plain Python versions instead.
"""

_ENTITIES = """entities AS (
  SELECT business_name, business_address, business_phone_number, business_postal_code,
         COUNT(*) AS n_rows
  FROM inspection_rows GROUP BY ALL
)"""

_BLOCKS = """blocks AS (
  SELECT business_name, business_address, business_phone_number, business_postal_code,
    CASE WHEN length(business_name) BETWEEN 2 AND 11 THEN 1
         WHEN length(business_name) BETWEEN 12 AND 14 THEN 2
         WHEN length(business_name) BETWEEN 15 AND 18 THEN 3
         WHEN length(business_name) BETWEEN 19 AND 23 THEN 4
         WHEN length(business_name) BETWEEN 24 AND 69 THEN 5 END AS band
  FROM entities
  WHERE business_postal_code IS NOT NULL AND length(business_name) BETWEEN 2 AND 69
)"""

RESTAURANT_ENTITIES_SQL = f"WITH {_ENTITIES} SELECT * FROM entities"

RESTAURANT_BLOCKS_SQL = f"WITH {_ENTITIES}, {_BLOCKS} SELECT * FROM blocks"

# Triples order field by field in byte order with NULL first.
_KEY = "ROW({p}business_name IS NOT NULL, coalesce({p}business_name, ''), {p}business_address IS NOT NULL, coalesce({p}business_address, ''), {p}business_phone_number IS NOT NULL, coalesce({p}business_phone_number, ''))"

RESTAURANT_CANDIDATE_PAIRS_SQL = f"""WITH {_ENTITIES}, {_BLOCKS}
SELECT l.business_postal_code, l.band,
  l.business_name AS name_left, l.business_address AS address_left,
  l.business_phone_number AS phone_left, r.business_name AS name_right,
  r.business_address AS address_right, r.business_phone_number AS phone_right
FROM blocks l JOIN blocks r
  ON l.business_postal_code = r.business_postal_code AND l.band = r.band
WHERE {_KEY.format(p='l.')} < {_KEY.format(p='r.')}"""

RESTAURANT_BLOCK_SIZES_SQL = f"""WITH {_ENTITIES}, {_BLOCKS},
sizes AS (SELECT business_postal_code, band, COUNT(*) AS spellings FROM blocks GROUP BY ALL)
SELECT business_postal_code, band, spellings, spellings * (spellings - 1) // 2 AS pairs,
  (spellings * (spellings - 1) // 2) / NULLIF(SUM(spellings * (spellings - 1) // 2) OVER (), 0)
    AS share_of_pairs
FROM sizes"""

INSPECTION_DEDUP_SQL = "SELECT *, COUNT(*) AS copies FROM inspection_rows GROUP BY ALL"

INSPECTION_ROW_CHECKS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN business_postal_code IS NULL OR NOT regexp_full_match(business_postal_code, '[0-9]{5}')
      THEN 'bad_postal'
    WHEN business_latitude IS NULL OR business_longitude IS NULL
      OR business_latitude = 0 OR business_longitude = 0 THEN 'no_coordinates'
    WHEN inspection_score IS NOT NULL AND (inspection_score < 0 OR inspection_score > 100)
      THEN 'bad_score'
    WHEN (violation_id IS NULL AND (violation_description IS NOT NULL OR risk_category IS NOT NULL))
      OR (violation_id IS NOT NULL AND violation_description IS NULL) THEN 'violation_mismatch'
    WHEN NOT suffix(inspection_id, '_' || strftime(inspection_date, '%Y%m%d'))
      THEN 'bad_inspection_id'
  END AS reason
  FROM inspection_rows
) WHERE reason IS NOT NULL"""

INSPECTION_CSV_ROUNDTRIP_SQL = "SELECT * FROM inspection_rows"
