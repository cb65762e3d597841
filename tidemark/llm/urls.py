"""Filtering urls by rules, running only the rules a url's tokens point to."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read

# A host suffix with a path prefix, and what becomes of urls below it.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

# Regular expressions over host + path, with a literal token each match contains.
SPAM_RULES = [
    (r"(^|[.-])spam-farm\.", ["spam", "farm"]),
    (r"(^|[.-])cheap-pills\.", ["cheap", "pills"]),
    (r"(^|[.-])free-casino\.", ["free", "casino"]),
    (r"/(casino|slots)-bonus(/|$)", ["bonus"]),
]

# Words of hosts by category. They count when no letter touches them, so digits
# may: bet365 is a bet, alphabet is not.
HOST_WORDS = {
    "gambling": """baccarat bet bets betting blackjack bookie bookies bookmaker bookmakers casino casinos gamble
        gambler gambling jackpot jackpots keno poker roulette sportsbook wagering""",
    "adult": """adult adults camgirl camgirls erotic erotica fetish hentai hookups milf milfs nsfw nude nudes porn
        porno pornography sex sexcam sexo sexy striptease strippers swingers xxx""",
    "advertising and tracking": """adclick adclicks adnetwork ads adserver adservers adservice adtech adverts
        clickstream popads popunder popunders remarketing retargeting""",
    "pharmacy": """cialis levitra phentermine sildenafil tadalafil tramadol valium viagra xanax""",
    "spam": """clickbait crackz giveaway giveaways keygen keygens linkfarm malware payday phishing replica
        replicas serialz spam spammer spammers spyware warez""",
}

# Words that ordinary hosts have too: parcels and issues are tracked, hospitals have
# a pharmacy, states a lottery. They count only beside a part that gives them away.
BESIDE = [
    ("bingo craps lottery lotto slots sweepstakes wager wagers",
     "win free bonus lucky online vegas best big play 4u cash"),
    ("cams escort escorts hookup lingerie naked playmates stripper webcams",
     "girl sexy hot live free adult night vip dating babe"),
    ("advert advertise advertiser advertisers advertising affiliate affiliates banners telemetry track trackers tracking",
     "ads. ads- -ads click pixel banner popup beacon tracker"),
    ("tracker", "ads. ads- -ads click pixel banner popup beacon tracking"),
    ("meds painkillers pharmacies pharmacy pill pills prescriptions rx steroids",
     "cheap buy discount online canad best order 4u noprescription generic"),
]

# Words that mean the same within longer ones, as in bestcasinoclub.
HOST_PARTS = {
    "gambling": "baccarat blackjack bookmaker casino gambling jackpot poker roulette sportsbook",
    "adult": "camgirl freeporn hentai pornhub porno pornstar pornvid sexcam sexchat sexshop",
    "advertising and tracking": "adclick adnetwork adserver adservice adtrack clicktrack doubleclick popunder",
    "pharmacy": "cheapmeds cheappills levitra onlinepharmacy phentermine sildenafil tadalafil tramadol viagra",
    "spam": "clickbait keygen linkfarm paydayloan spamlink warez",
}

# Phrases of hosts that hold such a word and mean something else.
HARMLESS = """adult-education adult-learning adult-literacy young-adult young-adults sex-education
    track-and-field anti-spam spam-filter anti-malware malware-removal anti-phishing problem-gambling
    gambling-addiction gambling-help""".split()

# Parts of words are found by runs of this many characters of the host.
RUN = 5

# The most rules sent to every task; larger rule tables are joined by shuffling.
BROADCAST_RULES = 100_000

TOKEN = "[^0-9A-Za-z]+"


def site_rule(rule: str, verdict: str) -> tuple[str, str, list[str], str, int]:
    """A site rule as a pattern: its host or a subdomain, then its path prefix."""
    host, _, path = rule.partition("/")
    whole = [t for t in [*host.split("."), *path.split("/")[:-1]] if t.isalnum()]
    return rule, rf"^([^/]*\.)?\Q{host}\E\Q/{path}\E", whole, verdict, len(rule)


def runs(word: str) -> list[str]:
    return [word[i:i + RUN] for i in range(len(word) - RUN + 1)]


def host_rules() -> list[tuple[None, str, list[str], str, int]]:
    """Rules for words, words beside others, parts of words and harmless phrases in hosts."""
    whole = r"^([^/]*[^a-z/])?{}([^a-z]|$)"
    rows = [(None, whole.format(w), [w], "block", 0) for words in HOST_WORDS.values() for w in words.split()]
    rows += [(None, rf"^(?=([^/]*[^a-z/])?{w}([^a-z]|$))[^/]*({'|'.join(map(re.escape, beside.split()))})", [w], "block", 0)
             for words, beside in BESIDE for w in words.split()]
    rows += [(None, rf"^[^/]*{w}", runs(w), "block", 0) for words in HOST_PARTS.values() for w in words.split()]
    return rows + [(None, whole.format(p), p.split("-"), "allow", 1) for p in HARMLESS]


def rule_table(spark: SparkSession) -> DataFrame:
    """The built-in rules: name, pattern, literal tokens, verdict and rank.

    Of the rules that fit, the highest rank decides. Site rules rank by length;
    spam patterns and host words rank below every site rule and have no name.
    Harmless phrases rank between the two.
    """
    rows = [site_rule(*r) for r in SITE_RULES]
    rows += [(None, pattern, tokens, "block", 0) for pattern, tokens in SPAM_RULES]
    rows += host_rules()
    return spark.createDataFrame(
        rows, "rule string, pattern string, tokens array<string>, rule_verdict string, rank int")


def url_parts(url) -> tuple:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    has = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.regexp_replace(url, r"(?s)^.*?://", "")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(has, lower).otherwise(""), F.when(has, path).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    Each rule is indexed under its literal token that the fewest urls hold; a
    rule without tokens is indexed under the empty token, which every url has.
    A url's tokens are its words, its host's words without digits, and all runs
    of ``RUN`` characters of its host.
    Only the rules found under a url's tokens are run on it. A url that no rule
    fits, a null and a malformed one get ``default``. Repeated rows are judged
    one by one; an empty rule table gives every url the default.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url_col))
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.length("host") - RUN + 1, F.lit(1))),
                        lambda i: F.substring("host", i, RUN))
    urls = (pages.select(F.struct(*kept).alias("_kept"), host.alias("host"), path.alias("path"))
            .withColumn("_tokens", F.array_distinct(F.concat(
                F.array(F.lit("")), F.split(F.concat("host", "path"), TOKEN),
                F.split("host", "[^a-z]+"), parts))))
    numbered = rules.withColumn("_rule", F.monotonically_increasing_id())
    literal = numbered.select("_rule", F.explode_outer("tokens").alias("_token"))
    few = rules.count() <= BROADCAST_RULES
    small = F.broadcast if few else (lambda df: df)
    wanted = literal.where("_token is not null").select("_token").distinct()
    seen = (urls.select(F.explode("_tokens").alias("_token")).join(small(wanted), "_token")
            .groupBy("_token").agg(F.count(F.lit(1)).alias("_urls")))
    index = (literal.join(seen, "_token", "left").groupBy("_rule")
             .agg(F.min_by(F.coalesce("_token", F.lit("")),
                           F.struct(F.coalesce("_urls", F.lit(0)), F.col("_token"))).alias("_token")))
    keyed = (numbered.join(index, "_rule")
             .select(F.col("_token").alias("_key"), "pattern", "rank", "rule", "rule_verdict"))
    fits = F.expr("regexp_like(concat(host, path), pattern)")
    found = (urls.withColumn("_row", F.monotonically_increasing_id())
             .withColumn("_token", F.explode("_tokens"))
             .join(small(keyed), F.col("_token") == F.col("_key"), "left")
             .withColumn("_hit", F.when(fits, F.struct("rank", "rule", "rule_verdict"))))
    best = found.groupBy("_row").agg(*[F.first(c).alias(c) for c in ("_kept", "host", "path")],
                                     F.max("_hit").alias("_hit"))
    return best.select("_kept.*", "host", "path", F.col("_hit.rule").alias("rule"),
                       F.coalesce("_hit.rule_verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the built-in rules."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
