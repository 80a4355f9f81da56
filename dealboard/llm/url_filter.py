"""URL filtering: rules for host and path first, then a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path. Its
few labelled URLs are in this module; the fitted weights have a fixed size and go to the
executors with the job.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealboard.llm.batches import by_size

# Host and path of URLs that training data should leave out, one per line.
BLOCKED_URLS = """
casino-royal.test/bonus/1
best-casino.test/slots/free-spins
www.online-casino-win.test/en/20
win-jackpot.test/play
free-bets.test/football/today
sportbets.test/odds/live
www.betting-tips.test/free-bets
poker-stars-win.test/tables
m.lucky-slots.test/spin?ref=3
cheap-pills.test/order
buy-pills-online.test/viagra
discount-pharmacy.test/pills/cheap
www.cheap-meds.test/no-prescription
adult-videos.test/watch/12
xxx-adult.test/girls
hot-sex-cams.test/live
www.porn-hub-free.test/videos
adult-x-dating.test/join
escort-adult.test/city/paris
blog.adult-stories.test/en/12.html
www.adult-chat.test/fr/room/3
blog.casino-tricks.test/de/roulette
blog.diet-pills.test/en/offer
ads-track.test/click?id=9
click-tracker.test/pixel.gif
m.ad-server.test/banner/300
popup-ads.test/redirect
track-ads-now.test/en/77
spam-farm.test/links/1
link-farm.test/seo/backlinks
www.seo-spam-links.test/buy
free-money-fast.test/crypto
get-rich-quick.test/now
www.replica-watches-cheap.test/rolex
payday-loans-fast.test/apply
warez-crack.test/keygen/download
free-cracks-serials.test/download.exe
torrent-movies-free.test/hd
malware-download.test/setup.exe
phishing-login-bank.test/verify/account
"""
# The same for URLs that are fine.
ALLOWED_URLS = """
www.city-news.test/politics/2024/05
daily-herald.test/en/article/1883
blog.gardening.test/2023/roses.html
m.weather.test/forecast/paris
encyclopedia.test/wiki/History_of_Rome
en.dictionary.test/word/bettering
university.test/courses/physics/101
www.library.test/catalogue/item/9382
recipes.test/fr/soupe-a-l-oignon
blog.travel-notes.test/es/madrid/
museum.test/collections/paintings
hospital.test/patients/information
docs.software.test/en/latest/install.html
forum.linux-users.test/thread/2841?page=2
www.school.test/de/unterricht/mathe
government.test/services/passport
science-journal.test/articles/10.1000/182
farm-museum.test/visit/opening-hours
www.winter-sports.test/skiing/results
m.cinema.test/programme/today
books.test/review/the-sea
www.town-guide.test/en/maps/5521#top
trackandfield.test/athletes/342
blog.theatre.test/en/844.html
health-advice.test/en/12?utm_source=feed
journal.test/fr/3321/
www.handwerk.test/de/71
m.noticias.test/es/6190?page=2&ref=x
blog.history.test/en/4093
nature.test/birds/robin
music-school.test/lessons/piano
www.railway.test/timetable/2024
charity.test/donate
council.test/meetings/minutes.pdf
astronomy.test/planets/saturn
blog.cooking.test/bread/sourdough
"""

# Host and path prefixes with their verdicts, as "host/path".
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BUCKETS = 1 << 14
SIZES = (3, 4, 5)
PATH_SHARE = 0.3
# Odds that an unknown site should be left out.
PRIOR_ODDS = 0.2


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://`` or for null."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", ""))
    host = F.translate(
        F.regexp_extract(after, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is the URL's or above it and whose path starts the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(fits & path.startswith(slash + rule_path), F.lit(rule)).otherwise(found)
    return found


def features(host: str, path: str) -> tuple[list[int], list[float]]:
    """Hash buckets of the character n-grams of host and path, and their values.

    The values' squares sum to 1 for the host and to less for the path, which tells less about
    a site. All numbers count as the same.
    """
    buckets, values = [], []
    for kind, text, share in (("h", f".{host}.", 1.0), ("p", f"{path.lower()}/", PATH_SHARE)):
        text = re.sub("[0-9]+", "0", text)
        grams = {text[start : start + size] for size in SIZES for start in range(len(text) - size + 1)}
        buckets += [zlib.crc32((kind + gram).encode("utf-8", "surrogatepass")) % BUCKETS for gram in grams]
        values += [share / len(grams) ** 0.5] * len(grams) if grams else []
    return buckets, values


def train(blocked: str = BLOCKED_URLS, allowed: str = ALLOWED_URLS, steps: int = 600) -> np.ndarray:
    """Weights per bucket, fitted by gradient descent with L2 shrinkage.

    The intercept is fixed: a URL that shares nothing with the labelled ones gets PRIOR_ODDS.
    """
    urls = [(u, 1.0) for u in blocked.split()] + [(u, 0.0) for u in allowed.split()]
    rows = np.zeros((len(urls), BUCKETS))
    for row, (url, _) in zip(rows, urls):
        host, slash, path = url.partition("/")
        buckets, values = features(host, re.split("[?#]", slash + path)[0])
        np.add.at(row, buckets, values)
    labels = np.array([label for _, label in urls])
    weights = np.zeros(BUCKETS)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-rows @ weights) / PRIOR_ODDS) - labels
        weights -= 4.0 * (rows.T @ miss / len(urls) + 1e-4 * weights)
    return weights


def judge_urls(urls: DataFrame, keep: list[str], url_column: str = "url", threshold: float = 0.4) -> DataFrame:
    """The ``keep`` columns of every row with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides. Where none fits, ``score``, the classifier's probability
    that the URL should be left out, does; an empty host is allowed, as nothing speaks against it.
    """
    weights = train()
    host, path = split_url(F.col(url_column))
    rows = urls.select(F.struct(*keep).alias("kept"), host.alias("host"), path.alias("path"))
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "path"):
            scores = []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                buckets, values = features(host, path)
                odds = PRIOR_ODDS * np.exp(weights[buckets] @ values)
                scores.append(float(odds / (1 + odds)) if host else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    judged = rows.mapInArrow(score, schema).withColumn("rule", matching_rule(F.col("host"), F.col("path")))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair]), F.col("rule"))
    by_score = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return judged.select("kept.*", "host", "path", "rule", F.coalesce(by_rule, by_score).alias("verdict"), "score")


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), ["page_id"])
