"""Judge URLs by host and path rules, and by a character language model where no rule fits.

The URLs that rules decide are the examples: allowed ones train one variable-order
Markov model, blocked ones another. A character is predicted from the two before
it; where that context is rare or unseen, Witten-Bell smoothing moves the weight
to the one character before it, and then to the character's plain frequency. A URL
is judged by the difference of both log-likelihoods per character, against a
threshold calibrated on a fifth of the examples that the models never count.

Characters are folded to a fixed alphabet first, so the model is a table of
``len(SYMBOLS) ** 3`` rows whatever the input, which bounds its broadcast.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.sources.sinks import storage_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The folded alphabet: ``0`` stands for any digit, ``*`` for any other character, ``^`` and ``$`` for start and end.
SYMBOLS = LOWER + "0./-_?=&#%*^$"
#: Width and reach of the score bins in which the threshold is sought.
BIN, REACH = 0.02, 10.0


@dataclass(frozen=True)
class Rule:
    """``host/path`` prefix with its verdict; it covers the host and all of its subdomains."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or end, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _folded(url: Column) -> Column:
    """The URL after its scheme, in SYMBOLS, with two start marks and an end mark."""
    rest = F.translate(F.regexp_replace(url, r"(?s)^.*?://", ""), UPPER + "123456789", LOWER + "000000000")
    return F.concat(F.lit("^^"), F.regexp_replace(rest, r"(?s)[^a-z0./\-_?=&#%]", "*"), F.lit("$"))


def _trigrams(urls: DataFrame) -> DataFrame:
    """One row per character of each url, as the three-symbol text that ends in it."""
    text = urls.withColumn("s", _folded(F.col("url")))
    at = F.sequence(F.lit(1), F.length("s") - 2)
    return text.select("*", F.explode(F.transform(at, lambda i: F.substring(F.col("s"), i, F.lit(3)))).alias("gram")).drop("s")


def character_model(examples: DataFrame) -> DataFrame:
    """Log-likelihood ratio of every possible trigram, from examples (url, accepted boolean).

    Columns gram and ratio; positive where accepted URLs make the last character likelier.
    """
    grams = _trigrams(examples)
    counts = grams.groupBy("gram").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    n = len(SYMBOLS)
    code = F.col("id")
    sign = lambda k: F.substring(F.lit(SYMBOLS), (F.floor(code / F.lit(n**k)) % n + 1).cast("int"), F.lit(1))
    every = counts.sparkSession.range(n**3).select(F.concat(sign(2), sign(1), sign(0)).alias("gram"))
    table = every.join(counts, "gram", "left").fillna(0).select(
        "gram", "good", "bad", F.substring("gram", 2, 2).alias("pair"), F.substring("gram", 3, 1).alias("last"),
        F.substring("gram", 1, 2).alias("context2"), F.substring("gram", 2, 1).alias("context1"),
    )
    for kind in ("good", "bad"):
        total, single = F.sum(kind).over(W.partitionBy("last")), F.sum(kind).over(W.partitionBy("pair"))
        table = table.withColumns({f"{kind}_last": total, f"{kind}_pair": single})
        seen = F.col(kind) > 0
        table = table.withColumns({
            f"{kind}_n2": F.sum(kind).over(W.partitionBy("context2")),
            f"{kind}_t2": F.count_if(seen).over(W.partitionBy("context2")),
            f"{kind}_n1": F.sum(kind).over(W.partitionBy("context1")),
            f"{kind}_t1": F.size(F.collect_set(F.when(seen, F.col("last"))).over(W.partitionBy("context1"))),
        })
    sums = counts.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()

    def log_probability(kind: str) -> Column:
        col = lambda name: F.col(f"{kind}_{name}")
        p = (col("last") + 0.5) / F.lit(sums[kind] + 0.5 * n)
        for own, seen, kinds in ((col("pair"), col("n1"), col("t1")), (F.col(kind), col("n2"), col("t2"))):
            p = F.when(seen > 0, (own + kinds * p) / (seen + kinds)).otherwise(p)
        return F.log(p)

    return table.select("gram", (log_probability("good") - log_probability("bad")).alias("ratio"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log-likelihood ratio per character of each distinct url; columns url and score."""
    grams = _trigrams(urls.select("url").where("url is not null").distinct())
    # The model has len(SYMBOLS) ** 3 rows at any input size.
    return grams.join(F.broadcast(model), "gram").groupBy("url").agg(F.avg("ratio").alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score from which URLs are accepted: best mean of both classes' accuracies, 0 if a class is missing.

    ``scored`` has columns score and accepted. Equally good thresholds: the one nearest to zero.
    """
    spot = F.floor(F.greatest(F.lit(-REACH), F.least(F.lit(REACH), F.col("score"))) / BIN)
    bins = scored.groupBy(spot.alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    ).collect()  # at most 2 * REACH / BIN + 1 rows
    good, bad = sum(b.good for b in bins), sum(b.bad for b in bins)
    if not good or not bad:
        return 0.0
    gain = lambda t: sum(b.good for b in bins if b.bin >= t) / good + sum(b.bad for b in bins if b.bin < t) / bad
    spots = sorted(b.bin for b in bins)
    middles = [(low + 1 + high) / 2 for low, high in zip(spots, spots[1:])] or [0.0]  # halfway between neighbouring scores
    return BIN * max(middles, key=lambda t: (gain(t), -abs(t)))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Host, path, rule and verdict (``allow`` or ``block``) of every row of pages (page_id, url).

    Returns page_id, host, path, rule (null where the model decided), verdict and score
    (null where a rule decided). Repeated rows stay. A null or empty URL has no
    characters to judge and scores 0; without examples of both kinds the threshold is 0
    and the model's ratios are close to 0, so undecided URLs lean to ``allow``.
    """
    storage_root(pages.sparkSession)
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    examples = judged.where("found is not null").select("url", (F.col("found.verdict") == "allow").alias("accepted")).distinct()
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = character_model(examples.where(~held_out)).checkpoint()
    check = examples.where(held_out)
    threshold = calibrated_threshold(score_urls(check, model).join(check, "url"))
    scores = score_urls(judged.where("found is null"), model)
    verdict = F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block")
    return judged.join(scores, "url", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", verdict).alias("verdict"),
        F.when(F.col("found").isNull(), F.coalesce("score", F.lit(0.0))).alias("score"),
    )
