"""DuckDB statements shared by the per-query statements in the plan modules.

These statements state what the jobs compute, over the tables registered as views under
their own names. They serve as independent checks of the Spark jobs; the jobs never run them.

Notes on matching Spark's text rules in DuckDB: Spark lower-cases the capital dotted I to
``i`` plus a combining dot (which then acts as a separator), while DuckDB gives a plain ``i``,
so the statements spell that case out; the Kelvin sign is mapped to ``k`` likewise.
"""

# Cleaned review text: ASCII a-z words separated by single spaces.
CLEAN = (
    "trim(regexp_replace(lower(replace(replace({text}, 'İ', 'i '), 'K', 'k')), "
    "'[^a-z]+', ' ', 'g'))"
)

# Lenient integer rating from raw score text (NULL when not a plain decimal number).
RATING = (
    "CASE WHEN regexp_matches(trim({score}, ' \t\n\r'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') "
    "THEN TRY_CAST(trunc(TRY_CAST(trim({score}, ' \t\n\r') AS DOUBLE)) AS INTEGER) END"
)


def tokens_sql(text: str) -> str:
    c = CLEAN.format(text=text)
    return f"CASE WHEN {c} = '' THEN []::VARCHAR[] ELSE string_split({c}, ' ') END"


def rating_sql(score: str) -> str:
    return RATING.format(score=score)


def stop_cte(scope: str = "global") -> str:
    where = "" if scope == "global" else "WHERE used_by = 'all'"
    return f"stop AS (SELECT list(DISTINCT word) AS words FROM stop_words {where})"


def filtered_cte(source: str = "app_reviews", scope: str = "global", cols: str = "review_id, app_name") -> str:
    """CTEs ``stop`` and ``filtered`` (stop-word-free token lists) over rows with content."""
    return f"""{stop_cte(scope)},
filtered AS (
  SELECT {cols}, {rating_sql('score')} AS rating,
         list_filter({tokens_sql('content')}, lambda w: NOT list_contains(stop.words, w)) AS t
  FROM {source}, stop
  WHERE content IS NOT NULL)"""


def grams_cte(n: int = 2, source_cols: str = "review_id, app_name, rating") -> str:
    """CTE ``grams``: one row per valid n-gram occurrence of ``filtered``."""
    parts = " || ' ' || ".join(f"t[i + {j}]" for j in range(n)).replace("t[i + 0]", "t[i]")
    return f"""grams AS (
  SELECT {source_cols}, unnest(list_transform(range(1, len(t) - {n - 2}), lambda i: {parts})) AS phrase
  FROM filtered),
valid AS (SELECT * FROM grams WHERE length(trim(phrase)) > 3 AND NOT contains(phrase, '  '))"""
