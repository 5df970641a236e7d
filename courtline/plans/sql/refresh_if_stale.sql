-- Status of every listed or previously built feed file.
WITH m AS (SELECT path, arg_max(sizeBytes, builtAt) AS m_size, arg_max(modifiedAt, builtAt) AS m_mtime
           FROM build_manifest GROUP BY path)
SELECT coalesce(s.path, m.path) AS path,
  CASE WHEN m.path IS NULL THEN 'new' WHEN s.path IS NULL THEN 'removed'
       WHEN s.sizeBytes IS DISTINCT FROM m.m_size OR s.modifiedAt IS DISTINCT FROM m.m_mtime THEN 'changed'
       ELSE 'unchanged' END AS status,
  (m.path IS NULL OR s.path IS NULL OR s.sizeBytes IS DISTINCT FROM m.m_size OR s.modifiedAt IS DISTINCT FROM m.m_mtime) AS stale
FROM source_files s FULL OUTER JOIN m ON s.path = m.path
