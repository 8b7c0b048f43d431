"""DuckDB reference implementations of the ``llm.queries`` results that SQL can express."""

_LOWERCASE_EXPR = """translate(
  coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

_WORDS_CTE = rf"""
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_EXPR}, '[^\x20\x09-\x0D]+') AS w FROM documents)"""

# Connected components. Requires ``nodes (id)`` and ``links (id, other)`` with edges in both directions.
_COMPONENTS_CTE = """
reach(id, other) AS (
  SELECT id, id FROM nodes
  UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
),
components AS (
  SELECT id, min(other) AS component_id,
         (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
  FROM reach GROUP BY id
)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id AS id, unnest(
    [concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
     FOR i IN range(1, greatest(len(w) - 4, 1) + 1)]) AS shingle
  FROM words WHERE len(w) > 0
),
nodes AS MATERIALIZED (
  SELECT doc_id AS id, count(shingle) AS size
  FROM documents LEFT JOIN shingles ON doc_id = id GROUP BY doc_id
),
common AS (
  SELECT a.id, b.id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL
),
links AS MATERIALIZED (
  SELECT common.id, other FROM common JOIN nodes a USING (id) JOIN nodes b ON other = b.id
  WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM nodes JOIN components USING (id)
"""

# The columns of ``language_model_scores`` that depend only on unigram counts.
UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, unnest(list_append(w, ' ')) AS token FROM words),
counts AS (
  SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n
"""

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_EXPR} AS normal FROM documents) WINDOW same AS (PARTITION BY normal)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
  SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
  WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
  SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
  WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), {_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

COLLOCATIONS = rf"""
WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
  FROM (SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWERCASE_EXPR}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
),
counts AS MATERIALIZED (
  SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS w
  FROM (SELECT lang, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]
          || [concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, len(w) - 1)]) AS phrase
        FROM pieces)
  GROUP BY lang, phrase
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(w) = 1 GROUP BY lang),
cuts AS (
  SELECT lang, phrase, f AS a, k, array_to_string(w[:k], ' ') AS head,
         array_to_string(w[k + 1:], ' ') AS rest
  FROM (SELECT *, unnest(range(1, len(w))) AS k FROM counts WHERE f >= 10)
),
scored AS (
  SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
         (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
  FROM cuts c JOIN counts x ON x.lang = c.lang AND x.phrase = head
              JOIN counts y ON y.lang = c.lang AND y.phrase = rest
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
),
longer AS (SELECT lang, unnest([head, rest]) AS phrase, a FROM cuts)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s JOIN totals USING (lang)
WHERE NOT EXISTS (
  FROM longer g WHERE g.lang = s.lang AND g.phrase = s.phrase AND 100 * g.a >= 50 * s.a)
QUALIFY rank <= 2000
"""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
  ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
  ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

INFILLING_ROUND_TRIP = """
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
         [('0x' || sha256('1:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
  FROM documents
),
cut AS (
  SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
         greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
         '<P>' || substr(whole, 1, low) AS p, '<M>' || substr(whole, low + 1, high - low) AS m,
         '<S>' || substr(whole, high + 1) AS s,
         CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
              WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END)
         AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
