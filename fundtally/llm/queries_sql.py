"""Brute-force DuckDB implementations of the corpus queries that can be expressed in plain SQL."""

import string

from fundtally.llm.licenses import (
    PHRASES,
    SEPARATORS,
    TEMPLATES,
    VARIANT_WORDS,
    VERBATIM_WORDS,
)

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
"""


def _words(text: str) -> str:
    lowercased = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"list_filter(regexp_split_to_array({lowercased}, '{SEPARATORS}'), lambda word: word <> '')"


def _join_words_sql(words: str) -> str:
    return f"' ' || array_to_string({words}, ' ') || ' '"


def _labelled_words_sql(entries) -> str:
    values = ", ".join(f"('{label}', '{text}')" for label, text in entries)
    return f"SELECT label, {_words('text')} AS words FROM (VALUES {values}) AS entries(label, text)"


LICENSE_FINDINGS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, text, {_words("coalesce(text, '')")} AS words FROM documents
),
phrases AS ({_labelled_words_sql(PHRASES)}),
templates AS ({_labelled_words_sql(TEMPLATES)}),
variants AS ({_labelled_words_sql(VARIANT_WORDS.items())}),
places AS (
    SELECT number, label, unnest(list_filter(
        range(len(texts.words)), lambda place: texts.words[place + 1 : place + len(phrases.words)] = phrases.words
    )) AS place
    FROM texts JOIN phrases ON list_has_all(texts.words, phrases.words)
),
lines AS (
    SELECT number, len({_words("line")}) AS size, sum(size) OVER (PARTITION BY number ORDER BY line_no)::BIGINT AS stop
    FROM (
        SELECT number, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT number, string_split(text, chr(10)) AS parts FROM texts)
    )
),
spans AS (
    SELECT number, list([stop - size + 1, stop + (SELECT max(len(words)) - 1 FROM templates)]) AS ends
    FROM lines WHERE size > 0 GROUP BY number
),
windows AS (
    SELECT number, unnest(list_transform(ends, lambda span: words[span[1] : span[2]])) AS words
    FROM texts JOIN spans USING (number)
),
verbatim AS (
    SELECT number, templates.words
    FROM texts JOIN templates ON len(templates.words) <= {VERBATIM_WORDS}
    WHERE contains({_join_words_sql("texts.words")}, {_join_words_sql("templates.words")})
),
findings AS (
    SELECT number, label, place, 1.0::DOUBLE AS score FROM places
    UNION ALL
    SELECT windows.number, label, NULL,
           len(list_intersect(windows.words, templates.words)) / len(list_distinct(templates.words)) AS score
    FROM windows JOIN templates ON list_has_any(windows.words, templates.words)
    LEFT JOIN variants USING (label)
    LEFT JOIN verbatim ON verbatim.number = windows.number AND verbatim.words = templates.words
    WHERE score >= 0.9 AND NOT list_has_any(windows.words, coalesce(variants.words, []))
      AND (len(templates.words) > {VERBATIM_WORDS} OR verbatim.words IS NOT NULL)
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (place IS NOT NULL), '') AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels, coalesce(max(score), 0) AS score
FROM texts LEFT JOIN findings USING (number)
GROUP BY number
"""


def _nearest_centroid_cte(iteration: int) -> str:
    return f"""nearest_{iteration} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
           list_sum(list_transform(list_zip(vector, centroid), lambda pair: (pair[1] - pair[2]) * (pair[1] - pair[2])))
               ::BIGINT AS distance
    FROM vectors, centroids_{iteration}
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY distance, cluster) = 1
)"""


def _update_centroids_cte(iteration: int) -> str:
    return f"""centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT ORDER BY component) AS mean
        FROM (
            SELECT cluster, component, sum(vector[component]) AS total, count(*) AS size
            FROM nearest_{iteration}, range(1, 65) AS components(component) GROUP BY ALL
        )
        GROUP BY cluster
    ) USING (cluster)
)"""


EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id,
           list_transform(embedding, lambda part: floor(1024 * part::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda part: isfinite(part))) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('3:' || vec_id), vector) - 1)::INT AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 8
),
{", ".join(f"{_nearest_centroid_cte(iteration)}, {_update_centroids_cte(iteration)}" for iteration in range(10))}, {_nearest_centroid_cte(10)}
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM nearest_10 JOIN centroids_10 USING (cluster)
"""
