"""Collection and monitoring presets as column expressions.

Presets are configuration: a handful of rows (the fixed ``topic_presets`` table). They are
read once on the driver, with a size check, and turned into boolean and distance
expressions, so applying every preset to the feed is a single pass over the posts with no
join at all: each post emits the names of the presets it passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.config import CONFIG_ROW_LIMIT
from eventlens.functions.geo import great_circle_miles, in_box
from eventlens.functions.keywords import matches_any


@dataclass(frozen=True)
class Preset:
    preset: str
    topic: str
    mode: str
    keywords: tuple
    languages: tuple
    exclude_retweets: bool
    center_lat: float | None
    center_lon: float | None
    radius_miles: float | None
    box: tuple | None
    max_posts: int | None
    model: str | None
    threshold: float | None

    @property
    def has_circle(self) -> bool:
        return self.center_lat is not None and self.center_lon is not None and self.radius_miles is not None

    @property
    def has_box(self) -> bool:
        return self.box is not None and len(self.box) == 4

    @property
    def query(self) -> str:
        """The preset as a search string: any of the keywords, without retweets if they are excluded."""
        return " OR ".join(self.keywords) + (" -filter:retweets" if self.exclude_retweets else "")

    # Column expressions over a flat post row with a ``words`` column (see ``with_words``).
    def lang_ok(self) -> Column:
        return F.coalesce(F.col("lang").isin(list(self.languages)), F.lit(False))

    def not_retweet(self) -> Column:
        return ~F.coalesce(F.col("is_retweet"), F.lit(False)) if self.exclude_retweets else F.lit(True)

    def keyword_ok(self, words: str = "words") -> Column:
        return matches_any(words, self.keywords)

    def miles(self) -> Column:
        return great_circle_miles("lat", "lon", F.lit(self.center_lat), F.lit(self.center_lon))

    def in_circle(self) -> Column:
        return F.coalesce(self.miles() <= F.lit(self.radius_miles), F.lit(False))

    def gate_circle(self) -> Column:
        """The local monitor's distance gate: rounded-up miles strictly below the limit."""
        return F.coalesce(F.ceil(self.miles()) < F.lit(self.radius_miles), F.lit(False))

    def inside_box(self) -> Column:
        w, s, e, n = self.box
        return in_box("lat", "lon", w, s, e, n)

    def collect_ok(self) -> Column:
        cond = self.lang_ok() & self.not_retweet() & self.keyword_ok()
        return cond & self.in_circle() if self.has_circle else cond


def load_presets(presets_df: DataFrame) -> list[Preset]:
    rows = presets_df.limit(CONFIG_ROW_LIMIT + 1).collect()
    if len(rows) > CONFIG_ROW_LIMIT:
        raise ValueError(f"more than {CONFIG_ROW_LIMIT} presets; presets are configuration")
    out = []
    for r in sorted(rows, key=lambda r: r["preset"]):
        out.append(Preset(
            r["preset"], r["topic"], r["mode"], tuple(r["keywords"] or ()), tuple(r["languages"] or ()),
            bool(r["exclude_retweets"]), r["center_lat"], r["center_lon"], r["radius_miles"],
            tuple(r["box"]) if r["box"] is not None else None, r["max_posts"], r["model"], r["threshold"]))
    return out


def with_words(posts: DataFrame) -> DataFrame:
    """Adds ``words``: lower-cased maximal runs of letters, digits and underscore."""
    from eventlens.functions.text import word_runs
    return posts.withColumn("words", word_runs(F.col("text")))


def explode_passing(df: DataFrame, conds: dict[str, Column], out_col: str = "preset") -> DataFrame:
    """One row per input row and name whose condition holds (a single pass, no join).

    ``explode_outer`` followed by a null test, rather than ``explode``: for ``explode`` the
    optimizer infers a non-empty-array filter and pushes it below the projection that computes
    the words, which would evaluate the tokenizer once per keyword instead of once per row.
    """
    if not conds:
        return df.withColumn(out_col, F.lit(None).cast("string")).where(F.lit(False))
    names = F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()])
    return (df.withColumn("_passing", F.filter(names, lambda x: x.isNotNull()))
            .select("*", F.explode_outer("_passing").alias(out_col)).drop("_passing")
            .where(F.col(out_col).isNotNull()))
