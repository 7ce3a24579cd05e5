"""URL verdicts from pattern rules that are found by their rarest token.

Each rule is filed under the literal token that occurs in the fewest URLs. A
URL fetches the rules filed under its own tokens, and only those patterns run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the crawl: verdict and host with path.
CRAWL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
               ("block", "net/es/"), ("block", "net/fr/")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    """Distinct host labels and path segments."""
    return F.array_distinct(F.filter(F.split(text, r"[./]"), lambda token: token != ""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as rows: ``rule`` (host and path), ``verdict`` and the ``pattern`` it stands for."""
    rows = F.inline(F.array(*(F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules)))
    quoted = F.regexp_replace("rule", r"([\\.\[\]{}()*+?^$|])", r"\\$1")
    return spark.range(1).select(rows).withColumn("pattern", F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every page's host, path, the longest rule that fits, and its verdict.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``rule``, ``verdict``
    and ``pattern``, which is matched against host and path. Rules must hold at
    least one whole host label or path segment. Of equally long rules
    the later in text order wins. Without a rule, as for null URLs and those
    without ``://``, ``rule`` is null and the verdict is ``default``.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    addresses = split.groupBy("host", "path").count()
    tokens = addresses.select("host", "path", "count", F.explode(_tokens(F.concat("host", "path"))).alias("token"))

    literals = rules.select("rule", "verdict", "pattern", F.explode(_tokens(F.col("rule"))).alias("token"))
    wanted = literals.select("token").distinct()
    frequency = tokens.join(wanted, "token", "left_semi").groupBy("token").agg(F.sum("count").alias("pages"))
    rarest = F.min_by("token", F.struct(F.coalesce("pages", F.lit(0)), "token")).alias("token")
    index = literals.join(frequency, "token", "left").groupBy("rule", "verdict", "pattern").agg(rarest)

    fits = tokens.join(index, "token").where(F.rlike(F.concat("host", "path"), F.col("pattern")))
    longest = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    return split.join(longest, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the crawl's rules on all pages."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark, CRAWL_RULES))


PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
split AS (
    SELECT page_id, translate(regexp_extract(coalesce(rest, ''), '^[^/?#]*'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(rest, ''), '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts),
rules(rule, rule_host, rule_path, verdict) AS (VALUES
    ('com/', 'com', '/', 'allow'), ('example.com/en/', 'example.com', '/en/', 'block'),
    ('www.example.com/en/', 'www.example.com', '/en/', 'allow'),
    ('net/es/', 'net', '/es/', 'block'), ('net/fr/', 'net', '/fr/', 'block'))
SELECT page_id, host, path,
       (SELECT max_by(rule, length(rule)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS rule,
       coalesce((SELECT max_by(verdict, length(rule)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)), 'allow') AS verdict
FROM split
"""
