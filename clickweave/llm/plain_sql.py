"""DuckDB SQL reference implementations for some of :mod:`clickweave.llm.queries`. Suitable for small tables only."""

from clickweave.llm.quality import SYMBOL_PATTERN
from clickweave.llm.words import WORD_PATTERN

_CORPUS_CTE = f"""corpus AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words
    FROM documents WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY body, source NULLS FIRST) = 1
)"""

# Connected components: label each `id` in `nodes` with the minimum id reachable through the (`a`, `b`) edges in `links`.
_COMPONENTS_CTE = """reach(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT links.b, reach.other FROM reach JOIN links ON links.a = reach.id
), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""


def _runs(width: int) -> str:
    """Build a CTE with the n-gram (`run`) starting at each word; `is_full` marks those with all ``width`` words."""
    return f"""runs AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = {width} AS is_full
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM corpus)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    )"""


def _coverage_cte(width: int, repeat_condition: str) -> str:
    """Build CTEs that flag a word as `is_covered` if it is in a full n-gram matching ``repeat_condition``."""
    return f"""{_runs(width)}, covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS is_covered
        FROM (SELECT doc_id, word, place, is_full AND {repeat_condition} AS repeats FROM runs)
    )"""


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE {_CORPUS_CTE}, {_runs(4)},
shingles AS (
    SELECT DISTINCT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM runs WHERE is_full OR place = 1
),
nodes AS (SELECT doc_id AS id, count(shingle) AS n_shingles FROM corpus LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY 1, 2
    ) JOIN nodes one ON one.id = a JOIN nodes other ON other.id = b
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings WHERE vec_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY embedding NULLS FIRST) = 1
),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x != 0)) > 0
),
links AS MATERIALIZED (
    SELECT one.id AS a, other.id AS b
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.id != other.id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

QUALITY_VERDICTS_SQL = f"""
WITH {_CORPUS_CTE}, {_coverage_cte(5, "count(*) OVER (PARTITION BY doc_id, run) > 1")},
measures AS (
    SELECT doc_id, source, n_words, word_chars, n_repeat_words,
        len(regexp_extract_all(body, '{SYMBOL_PATTERN}')) AS n_symbols,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM corpus JOIN (
        SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
            count(*) FILTER (is_covered) AS n_repeat_words
        FROM corpus LEFT JOIN covered USING (doc_id) GROUP BY doc_id
    ) USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS pages, count(*) FILTER (failed) AS failures
    FROM measures WHERE source IS NOT NULL GROUP BY source
),
moments AS (
    SELECT *, avg(failures / pages) OVER () AS mean, var_pop(failures / pages) OVER () AS spread,
        avg(1 / pages) OVER () AS noise
    FROM hosts
),
rates AS (
    SELECT source, (spread / (mean * (1 - mean)) - noise) / (1 - noise) AS between_hosts,
        if(spread = 0 OR noise = 1, 20, greatest(1 / greatest(between_hosts, 1 / 1001) - 1, 20)) AS strength,
        (failures + mean * strength) / (pages + strength) AS host_failure_rate
    FROM moments
),
judged AS (
    SELECT *, coalesce(host_failure_rate > 0.5, false) AS host_rejected FROM measures LEFT JOIN rates USING (source)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR host_rejected) AS kept, host_failure_rate, host_rejected
FROM judged
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_CORPUS_CTE}, {_coverage_cte(20, "row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered), '')) AS kept_sha256
FROM corpus LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
