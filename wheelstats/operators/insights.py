"""Reports that combine downloads, releases and request logs for package authors and visitors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.functions.dates import week_start
from wheelstats.functions.text import normalize_name
from wheelstats.functions.urls import with_state
from wheelstats.session import keep_rows

WEEK = "package_downloaded_week"


def totals_by_age(metrics: DataFrame, counts: DataFrame) -> DataFrame:
    """Each package's total downloads in every week of its life.

    Packages are observed from their origin week to the latest week of
    ``counts``; a week without downloads carries the total forward, and the
    total is 0 before the first download.
    """
    rows = metrics.where(F.col("first_distribution_week").isNotNull())
    last = F.datediff(counts.agg(F.max(WEEK)).scalar(), "first_distribution_week") / 7 + 1
    age = F.col("weeks_since_first_distribution").cast("int")
    by_age = Window.partitionBy("package_name").orderBy(age)
    # A row stands for the ages up to the next row; the first also for those before it.
    spans = rows.select(
        "package_name",
        age.alias("since"),
        "cumulative_downloads",
        F.when(F.lag(age).over(by_age).isNull(), F.lit(1)).otherwise(age).alias("first"),
        F.coalesce(F.lead(age).over(by_age) - 1, last.cast("int")).alias("last"),
    )
    lived = spans.select("*", F.explode(F.sequence("first", "last")).alias("age"))
    total = F.when(F.col("age") < F.col("since"), F.lit(0)).otherwise(F.col("cumulative_downloads"))
    return lived.select("package_name", F.col("age").cast("bigint").alias("age_weeks"), total.alias("total"))


def growth_by_age(metrics: DataFrame, counts: DataFrame) -> DataFrame:
    """Per week of life, how many packages are observed and quartiles of their total downloads.

    Quantiles are the totals at rank ``ceil(p * packages)``, counted per distinct
    total so that they combine before the shuffle.
    """
    ranked = [
        F.expr(f"percentile_disc({p / 100}) within group (order by total)").cast("bigint").alias(f"p{p}")
        for p in (25, 50, 75, 90)
    ]
    return totals_by_age(metrics, counts).groupBy("age_weeks").agg(F.count("*").alias("packages"), *ranked)


def _listed(requests: DataFrame) -> DataFrame:
    """The package list of every request whose URL state is valid."""
    decoded = keep_rows(with_state(requests, "current_url").select("_s"), F.col("_s.error").isNull())
    return decoded.select(F.filter("_s.packages", lambda name: name != "").alias("names"))


def packages_compared_together(requests: DataFrame) -> DataFrame:
    """Pairs of packages listed in the same requests, with their Jaccard similarity.

    Requests for the same set of packages are counted first, so a popular
    comparison gives its pairs once.
    """
    sets = _listed(requests).groupBy(F.array_sort(F.array_distinct("names")).alias("names"))
    sets = sets.agg(F.count("*").alias("requests"))
    single = sets.select(F.explode("names").alias("name"), "requests").groupBy("name")
    single = single.agg(F.sum("requests").alias("requests"))
    later = F.transform(
        "names",
        lambda a, k: F.transform(
            F.slice("names", k + 2, F.size("names")), lambda b: F.struct(a.alias("package_a"), b.alias("package_b"))
        ),
    )
    pairs = sets.select(F.explode(F.flatten(later)).alias("pair"), "requests").groupBy("pair.package_a", "pair.package_b")
    pairs = pairs.agg(F.sum("requests").alias("requests_together"))
    for side in ("a", "b"):
        own = single.select(F.col("name").alias(f"package_{side}"), F.col("requests").alias(f"requests_{side}"))
        pairs = pairs.join(own, f"package_{side}")
    either = F.col("requests_a") + F.col("requests_b") - F.col("requests_together")
    return pairs.select(
        "package_a", "package_b", "requests_together", "requests_a", "requests_b",
        (F.col("requests_together") / either).alias("similarity"),
    )


def release_adoption(events: DataFrame, distributions: DataFrame, days: int = 28) -> DataFrame:
    """Each release's share of its package's downloads in the ``days`` after its upload.

    Events are counted per day and version first.  A release adds up the
    counts of the whole days in its window; only on the window's first and
    last day are single events compared with its exact bounds.
    """
    files = distributions.where(F.col("name").isNotNull()).select(
        F.lower("name").alias("package_name"), "version", "filename", "upload_time"
    )
    releases = files.groupBy("package_name", "version").agg(F.min("upload_time").alias("released_at"))
    releases = releases.where(F.col("released_at").isNotNull())
    owners = files.select(F.col("filename"), "package_name", F.col("version").alias("_version")).dropDuplicates(["filename"])
    loaded = events.select("timestamp", F.col("file.filename").alias("filename")).join(owners, "filename")
    loaded = loaded.withColumn("day", F.to_date("timestamp"))
    until = F.col("released_at") + F.expr(f"interval {days} days")
    window = releases.select(
        "*", until.alias("_until"), F.posexplode(F.sequence(F.to_date("released_at"), F.to_date(until))).alias("_k", "day")
    )
    edge = F.col("_k").isin(0, days)
    daily = loaded.groupBy("package_name", "_version", "day").agg(F.count("*").alias("n"))
    whole = window.where(~edge).join(daily, ["package_name", "day"])
    exact = window.where(edge).join(loaded, ["package_name", "day"]).where(
        (F.col("timestamp") >= F.col("released_at")) & (F.col("timestamp") < F.col("_until"))
    )
    columns = ["package_name", "version", "_version"]
    counted = whole.select(*columns, "n").union(exact.select(*columns, F.lit(1).cast("bigint")))
    own = F.when(F.col("_version") == F.col("version"), F.col("n")).otherwise(F.lit(0))
    sums = counted.groupBy("package_name", "version").agg(
        F.sum(own).alias("version_downloads"), F.sum("n").alias("package_downloads")
    )
    return releases.join(sums, ["package_name", "version"], "left").select(
        "package_name", "version", "released_at",
        F.coalesce("version_downloads", F.lit(0)).alias("version_downloads"),
        F.coalesce("package_downloads", F.lit(0)).alias("package_downloads"),
        (F.col("version_downloads") / F.col("package_downloads")).alias("adoption"),
    )


def _shortened(name: Column) -> Column:
    """Hashes of the name and of what is left without any one or two of its characters."""

    def without_one(text: Column) -> Column:
        places = F.when(text != "", F.sequence(F.lit(1), F.length(text)))
        cut = F.transform(places, lambda k: F.concat(F.left(text, k - 1), F.substr(text, k + 1)))
        return F.coalesce(cut, F.array().cast("array<string>"))

    once = F.array_distinct(without_one(name))
    twice = F.flatten(F.transform(once, without_one))
    return F.array_distinct(F.transform(F.concat(F.array(name), once, twice), lambda text: F.xxhash64(text)))


def unknown_name_suggestions(requests: DataFrame, edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names that visitors asked for and the catalogue lacks, with the closest names it has.

    Names within two edits share what is left after taking at most two
    characters from each, so candidates come from an equi-join on that; the
    edit distance then decides. A name gives a hundred such parts and more, so
    both sides are spread over tasks first, and neither is broadcast.
    """
    typed = edits.where(F.col("action").isin("add", "check")).select(normalize_name("package_name").alias("name"))
    asked = _listed(requests).select(F.explode("names").alias("name")).union(typed)
    asked = asked.groupBy("name").agg(F.count("*").alias("times_sought")).where(F.col("name") != "")
    served = catalog.select(F.col("package_name").alias("served")).where("served is not null").distinct()
    unknown = asked.join(served, asked["name"] == served["served"], "left_anti")
    # A name longer than any served one by more than two characters has no neighbour.
    near = unknown.where(F.length("name") <= served.agg(F.max(F.length("served"))).scalar() + 2)
    tasks = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = near.repartition(tasks, "name").select("name", F.explode(_shortened(F.col("name"))).alias("part"))
    parts = served.repartition(tasks, "served").select("served", F.explode(_shortened(F.col("served"))).alias("part"))
    pairs = near.join(parts.hint("merge"), "part")
    pairs = pairs.select("name", "served").distinct().withColumn("distance", F.levenshtein("name", "served", 2))
    lists = pairs.where(F.col("distance") >= 0).groupBy("name", "distance").agg(
        F.array_sort(F.collect_list("served")).alias("suggestions")
    )
    closest = lists.groupBy("name").agg(F.min(F.struct("distance", "suggestions")).alias("best"))
    return unknown.join(closest, "name", "left").select(
        "name", "times_sought", F.col("best.distance").alias("distance"),
        F.coalesce("best.suggestions", F.array().cast("array<string>")).alias("suggestions"),
    )


def download_forecast(counts: DataFrame, first_week: dt.date, weeks: int = 4, memory: int = 12) -> DataFrame:
    """Expected weekly downloads of every package for ``weeks`` weeks from ``first_week``.

    The forecast is the mean of the last ``memory`` weeks before, recent weeks
    weighing more; weeks without downloads count as 0.
    """
    past = counts.where((F.col(WEEK) < F.lit(first_week)) & F.col("package_name").isNotNull())
    back = F.datediff(F.lit(first_week), WEEK) / 7
    weight = F.greatest(F.lit(0), memory + 1 - back)
    level = F.sum(F.col("downloads") * weight) / (memory * (memory + 1) / 2)
    coming = F.array(*[F.lit(first_week + dt.timedelta(weeks=k)) for k in range(weeks)])
    levels = past.groupBy("package_name").agg(level.alias("forecast"))
    return levels.select("package_name", F.explode(coming).alias("week"), "forecast")


def download_totals_cube(events: DataFrame) -> DataFrame:
    """Downloads per week by country, Python version and installer, with the sums over each of them.

    Events are counted by all three first, so subtotals add up counts, not events.
    A summed dimension is null and has its ``all_`` flag set; a missing value is
    null without it.
    """
    finest = events.groupBy(
        week_start("timestamp").alias("week"),
        "country_code",
        F.substring_index("details.python", ".", 2).alias("python_minor"),
        F.col("details.installer.name").alias("installer"),
    ).agg(F.count("*").alias("n"))
    sides = {"country_code": "all_countries", "python_minor": "all_python_versions", "installer": "all_installers"}
    sets = [["week", *[side for k, side in enumerate(sides) if number >> k & 1]] for number in range(8)]
    flags = [(F.grouping(side) == 1).alias(flag) for side, flag in sides.items()]
    totals = finest.groupingSets([[F.col(name) for name in one] for one in sets], "week", *sides)
    return totals.agg(*flags, F.sum("n").alias("downloads")).select("week", *sides, *sides.values(), "downloads")
