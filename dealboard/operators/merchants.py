"""Figures that follow merchants, customers and places over both kinds of bookings.

They count the bookings behind the facts: keys present, a period that counts them, and a place
whose province exists. Users are distinct and exact at every level. Bookings are always summed
per user first, so no task holds all bookings of a large merchant.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealboard.functions.flags import has_code, is_done
from dealboard.functions.periods import DAY, MONTH, SECONDS_PER_DAY, epoch_seconds, local_date
from dealboard.operators.facts import keyed_bookings, place_provinces, stamped_bookings
from dealboard.operators.joins import skew_safe_join
from dealboard.operators.metrics import group_measures, merge_user_measures, user_measures
from dealboard.schemas import DEAL_KIND, RESERVATION_KIND, BookingKind
from dealboard.sources.tables import Tables

KINDS = (DEAL_KIND, RESERVATION_KIND)
WEEK_DAYS = 7
TASK_BOOKINGS = 500_000


def booking_measures(kind: BookingKind) -> dict[str, Column]:
    """What one booking adds to a fact's additive measures, and 1 for the booking itself."""
    has_id = F.col("id").isNotNull() if kind is DEAL_KIND else has_code()
    used = is_done() if kind is DEAL_KIND else has_code() & is_done()
    return {"rows": F.lit(1), "booked": has_id.cast("int"), "used": used.cast("int")}


def task_count(tables: Tables) -> int:
    """How many tasks share out both booking logs, so that a task's load does not grow with the logs."""
    bookings = sum(tables.bookings(kind).count() for kind in KINDS)
    return max(tables.spark.sparkContext.defaultParallelism, ceil(bookings / TASK_BOOKINGS))


def user_activity(
    tables: Tables,
    grain: str,
    zone: str,
    first=None,
    last=None,
    keys: tuple[str, ...] = ("business_id",),
    together: str = "business_id",
    tasks: int | None = None,
) -> DataFrame:
    """Counted bookings of both kinds per user, period and ``keys``.

    Columns ``<kind>_rows``, ``<kind>_booked`` and ``<kind>_used`` per kind, 0 where there are none.
    Places without a known province are left out. ``keys`` may name the place and its ``province_id``.

    A user's rows of one ``together`` value share a task, so windows over them need no other shuffle.
    Rows without a user belong to nobody: ``apart`` spreads them by place and period, and is NULL for users.
    """
    sides = []
    for kind in KINDS:
        rows = stamped_bookings(tables.bookings(kind), kind, grain, zone, first, last)
        own = booking_measures(kind)
        flags = [(own[m] if k is kind else F.lit(0)).alias(f"{k.name}_{m}") for k in KINDS for m in own]
        sides.append(rows.select("business_id", "place_id", "user_id", "created_at", *flags))
    both = sides[0].unionByName(sides[1])
    sums = [F.sum(c).alias(c) for c in both.columns[4:]]
    known = place_provinces(tables.places(), tables.provinces()).select("place_id", "province_id")
    apart = F.when(F.col("user_id").isNull(), F.xxhash64("place_id", "created_at"))
    groups = list(dict.fromkeys([*keys, "user_id", "apart", "created_at"]))
    placed = both.join(known, "place_id").withColumn("apart", apart).select(*groups, *both.columns[4:])
    dealt = placed.repartition(tasks or task_count(tables), together, "user_id", "apart")
    return dealt.groupBy(*groups).agg(*sums)


def _total(measure: str) -> Column:
    return reduce(Column.__add__, (F.col(f"{kind.name}_{measure}") for kind in KINDS))


def customer_months(activity: DataFrame) -> DataFrame:
    """Per business and month: volumes by kind, and how many customers were new or came back.

    A user's first month at a business comes from a window over the user's own months, of which
    there are few.
    """
    own_months = Window.partitionBy("business_id", "user_id", "apart")
    seen = activity.withColumn("new", F.col("created_at") == F.min("created_at").over(own_months))
    known = F.col("user_id").isNotNull()
    return seen.groupBy("business_id", "created_at").agg(
        *(F.sum(f"{kind.name}_{m}").alias(f"{kind.name}_{m}") for kind in KINDS for m in ("booked", "used")),
        F.count("user_id").alias("users"),
        F.count_if(known & (F.col("deal_rows") > 0) & (F.col("reservation_rows") > 0)).alias("users_both"),
        F.count_if(known & F.col("new")).alias("new_users"),
        F.count_if(known & ~F.col("new")).alias("returning_users"),
    )


LEVELS = {
    "programme": (),
    "province": ("province_id",),
    "business": ("province_id", "business_id"),
    "place": ("province_id", "business_id", "place_id"),
}


def programme_levels(activity: DataFrame) -> DataFrame:
    """Per month and group of every level: volumes by kind, and distinct users, businesses and places.

    A user's groups of a month are put in order once. The user then counts at each level where its group
    differs from the one before, so the users of all levels come from sums, and no row is copied per level.
    """
    own_groups = Window.partitionBy("created_at", "user_id", "apart").orderBy(*LEVELS["place"])

    def enters(keys: tuple[str, ...]) -> Column:
        same = reduce(Column.__and__, (F.col(k) == F.lag(k).over(own_groups) for k in keys), F.row_number().over(own_groups) > 1)
        return (F.col("user_id").isNotNull() & ~same).cast("long")

    volumes = [f"{kind.name}_{m}" for kind in KINDS for m in ("booked", "used")]
    entries = [f"{level}_users" for level in LEVELS]
    seen = activity.select("created_at", *LEVELS["place"], *volumes, *(enters(k).alias(f"{n}_users") for n, k in LEVELS.items()))
    groups = seen.groupBy("created_at", *LEVELS["place"]).agg(*(F.sum(c).alias(c) for c in volumes + entries))
    # Keys are never NULL, so a level is known by the ids it leaves out.
    level = F.when(F.col("province_id").isNull(), "programme").when(F.col("business_id").isNull(), "province")
    level = level.when(F.col("place_id").isNull(), "business").otherwise("place")
    counted = groups.withColumns({"a_business": F.col("business_id"), "a_place": F.col("place_id")})
    summed = counted.groupingSets(
        [[F.col("created_at"), *map(F.col, keys)] for keys in LEVELS.values()], "created_at", *LEVELS["place"]
    ).agg(
        *(F.sum(c).alias(c) for c in volumes + entries),
        F.count_distinct("a_business").alias("businesses"),
        F.count_distinct("a_place").alias("places"),
    )
    users = reduce(lambda rest, n: F.when(F.col("level") == n, F.col(f"{n}_users")).otherwise(rest), LEVELS, F.lit(None))
    return summed.withColumn("level", level).select(
        "created_at", "level", *LEVELS["place"], *volumes, users.alias("users"), "businesses", "places"
    )


def follow_ups(tables: Tables, zone: str) -> DataFrame:
    """Per business and month: reservations, and those whose customer later books a deal there.

    Both logs are first reduced to one row per business, user and second. The next deal is then looked
    for within the day, and only where the day has none among the first deals of the user's later days.
    So a group holds at most a day's seconds, or one row per day, however often a user books.
    """
    known = place_provinces(tables.places(), tables.provinces()).select("place_id")
    who, no = ["business_id", "user_id"], F.lit(None).cast("long")

    def counted(kind: BookingKind) -> DataFrame:
        rows = tables.bookings(kind).where(F.col("user_id").isNotNull()).withColumn("at", F.col("created_at"))
        stamped = stamped_bookings(rows, kind, MONTH, zone).select(*who, "place_id", "created_at", "at")
        return skew_safe_join(stamped, known, "place_id", "left_semi")

    reserved = counted(RESERVATION_KIND).select(*who, F.col("at").alias("second"), "created_at", F.lit(1).alias("n"), no.alias("deal"))
    deals = counted(DEAL_KIND).select(*who, epoch_seconds(F.col("at"), True).cast("long").alias("second"), no.alias("created_at"), F.lit(0).alias("n"), F.col("at").alias("deal"))
    seconds = reserved.unionByName(deals).groupBy(*who, "second").agg(
        F.max("created_at").alias("created_at"), F.sum("n").alias("n"), F.min("deal").alias("deal")
    ).withColumn("day", F.floor(F.col("second") / SECONDS_PER_DAY))
    later_days = Window.partitionBy(*who).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy(*who, "day").agg(F.min("deal").alias("first_deal"))
    after = days.select(*who, "day", F.min("first_deal").over(later_days).alias("deal_after"))
    rest_of_day = Window.partitionBy(*who, "day").orderBy(F.desc("second")).rowsBetween(Window.unboundedPreceding, 0)
    found = seconds.withColumn("deal", F.min("deal").over(rest_of_day)).where("n > 0").join(after, [*who, "day"])
    # Mistaken times can lie very far apart, so delays are summed as decimals.
    delay = F.coalesce("deal", "deal_after").cast("decimal(20,0)") - F.col("second").cast("decimal(17,0)") * 1000
    followed = F.coalesce(F.sum(F.when(delay.isNotNull(), F.col("n"))), F.lit(0))
    return found.groupBy("business_id", "created_at").agg(
        F.sum("n").alias("reservations"),
        followed.alias("followed"),
        (F.sum(delay * F.col("n")).cast("double") / F.nullif(followed, F.lit(0)) / 1000).alias("mean_delay"),
    )


def activity_changes(activity: DataFrame, zone: str) -> DataFrame:
    """Per business and day: that day's figures, and how those of the trailing week change.

    A booking adds to the week on its day and leaves it seven days later. A user's booking days are
    merged into spans of coverage, each of which adds one user at its start and takes it away after
    its end. So no booking is copied to the days of its week.
    """
    day = F.unix_date(local_date(F.col("created_at"), zone))
    daily = activity.select(
        "business_id", "user_id", "apart", day.alias("day"), _total("rows").alias("rows"), _total("booked").alias("booked")
    )
    own_days = Window.partitionBy("business_id", "user_id", "apart").orderBy("day")
    known = F.col("user_id").isNotNull()
    apart = lambda gap: (known & F.coalesce(gap >= WEEK_DAYS, F.lit(True))).cast("int")
    spans = daily.select(
        "*",
        apart(F.col("day") - F.lag("day").over(own_days)).alias("starts"),
        apart(F.lead("day").over(own_days) - F.col("day")).alias("ends"),
    )
    zero = F.lit(0).cast("long")
    comes = F.struct(
        F.col("day"), F.col("booked"), known.cast("long").alias("users"), F.col("rows"),
        F.col("rows").alias("rows_change"), F.col("booked").alias("booked_change"), F.col("starts").cast("long").alias("users_change"),
    )
    goes = F.struct(
        (F.col("day") + WEEK_DAYS).alias("day"), zero.alias("booked"), zero.alias("users"), zero.alias("rows"),
        (-F.col("rows")).alias("rows_change"), (-F.col("booked")).alias("booked_change"), (-F.col("ends")).cast("long").alias("users_change"),
    )
    changes = spans.select("business_id", F.explode(F.array(comes, goes)).alias("c")).select("business_id", "c.*")
    return changes.groupBy("business_id", "day").agg(*(F.sum(c).alias(c) for c in changes.columns[2:]))


def activity_weeks(changes: DataFrame, tasks: int) -> DataFrame:
    """The trailing week's figures from each day of ``activity_changes`` up to the next, ``next_day``.

    The running sums go over a business's days, however many bookings those hold.
    """
    days = Window.partitionBy("business_id").orderBy("day")
    return changes.repartition(tasks, "business_id").select(
        "business_id", "day", "rows", "booked", "users",
        *(F.sum(f"{m}_change").over(days).alias(f"{m}_week") for m in ("rows", "booked", "users")),
        F.lead("day").over(days).alias("next_day"),
    ).where("rows_week > 0")


def activity_trend(weeks: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """One row per business and day whose week holds a booking, from ``activity_weeks``.

    ``first`` and ``last`` are day numbers.
    """
    # Between two changes the week's figures stay the same.
    filled = weeks.withColumn("on", F.explode(F.sequence("day", F.col("next_day") - 1)))
    if first is not None:
        filled = filled.where(F.col("on") >= first)
    if last is not None:
        filled = filled.where(F.col("on") <= last)
    on_the_day = lambda c: F.when(F.col("on") == F.col("day"), F.col(c)).otherwise(F.lit(0)).alias(c)
    return filled.select(
        "business_id", F.date_from_unix_date("on").alias("day"),
        on_the_day("booked"), "booked_week", on_the_day("users"), "users_week",
    )


def rank_places(used: DataFrame, places: DataFrame) -> DataFrame:
    """Places ranked within their province by ``used``.

    Places are first counted per province and value. Positions are sums over these counts from the
    top, so a province is never sorted place by place; equal places share a position.
    """
    placed = used.join(places, "place_id")
    values = placed.groupBy("province_id", "used").agg(F.count("*").alias("equal"))
    province = Window.partitionBy("province_id")
    above = province.orderBy(F.desc("used")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(
        "province_id", "used",
        F.sum(F.col("used") * F.col("equal")).over(province).alias("province_used"),
        (F.coalesce(F.sum("equal").over(above), F.lit(0)) + 1).alias("position"),
    )
    share = F.when(F.col("province_used") > 0, F.col("used") / F.col("province_used"))
    return skew_safe_join(placed, ranked, ["province_id", "used"], "inner").withColumn("share", share)


def place_use(bookings: dict[str, DataFrame]) -> DataFrame:
    """Completed bookings of both kinds per place; ``bookings`` holds the counted ones by kind."""
    done = {DEAL_KIND.name: is_done(), RESERVATION_KIND.name: has_code() & is_done()}
    sides = [bookings[k.name].select("place_id", done[k.name].cast("long").alias("used")) for k in KINDS]
    return sides[0].unionByName(sides[1]).groupBy("place_id").agg(F.sum("used").alias("used"))


def closing_figures(tables: Tables, expired: DataFrame, stamp: int, business_id: int | None) -> DataFrame:
    """Facts of expired deals over all their bookings up to ``stamp``, by place and as a whole.

    The row of the whole deal has no ``place_id``. Its users are distinct over all places: each
    user's sums count once under the place and once without it.
    """
    bookings = tables.deal_bookings().where(F.col("created_at") <= F.lit(stamp * DEAL_KIND.unit))
    if business_id is not None:
        bookings = bookings.where(F.col("business_id") == F.lit(business_id))
    stamped = keyed_bookings(bookings, DEAL_KIND).withColumn("created_at", F.lit(stamp).cast("long"))
    known = place_provinces(tables.places(), tables.provinces()).select("place_id")
    by_user = (
        user_measures(stamped, DEAL_KIND)
        .join(expired.select("deal_id"), "deal_id", "left_semi")
        .join(known, "place_id", "left_semi")
        .join(tables.businesses().select(F.col("id").alias("business_id")), "business_id", "left_semi")
    )
    both = by_user.withColumn("place_id", F.explode(F.array("place_id", F.lit(None))))
    return group_measures(merge_user_measures(both, DEAL_KIND), DEAL_KIND)


def nest_closing_figures(figures: DataFrame, tables: Tables, expired: DataFrame) -> DataFrame:
    """One row per business and deal: the whole deal's measures, and its places with theirs and names."""
    places = tables.places().join(
        tables.provinces().select(F.col("id").alias("province_id"), F.col("name").alias("province_name")), "province_id"
    ).select(F.col("id").alias("place_id"), F.col("name").alias("place_name"), "province_name")
    businesses = tables.businesses().select(F.col("id").alias("business_id"), F.col("name").alias("business_name"))
    named = figures.join(places, "place_id", "left").join(businesses, "business_id").join(expired, "deal_id")
    measures = ("booked", "used", "user_booked", "user_used")
    whole = F.col("place_id").isNull()
    return named.groupBy("business_id", "deal_id", "expire_at").agg(
        *(F.max(F.when(whole, F.col(m))).alias(m) for m in measures),
        F.sort_array(F.collect_list(F.when(~whole, F.struct(*DEAL_KIND.place_fields)))).alias("places"),
    )
