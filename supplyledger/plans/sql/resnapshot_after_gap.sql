-- Facility ids after re-baselining facilities from the live source with deletes for keys lost in a gap:
-- exactly the UUID-shaped facility keys of the source.
SELECT DISTINCT lower(trim(pk)) AS id
FROM source_rows
WHERE source_table = 'referencedata.facilities'
  AND regexp_full_match(lower(trim(pk)), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
