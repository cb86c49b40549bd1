"""Finds personal data and secrets: fixed patterns, and spans that weak labelers together vouch for."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthkit.session import kept


KINDS = ("email", "ip", "card", "phone", "secret", "national", "name")
#: What each kind is reported as; national phone numbers have no country code.
REPORTED = ("email", "ip", "card", "phone", "secret", "phone", "name")
#: Common given names, those that are places or months too, common surnames, and words that follow a place's name.
GIVEN = ("Ahmed|Alice|Ana|Andrea|Andrew|Anna|Anne|Anthony|Antonio|Barbara|Brian|Carlos|Carmen|Charles|Christine|Claire|Daniel|"
         "David|Elena|Elizabeth|Emily|Emma|Eric|Fatima|Francesca|George|Giulia|Hans|Helen|Isabel|Jack|James|Jan|Jane|Javier|Jean|"
         "Jennifer|Jessica|John|Jose|Joseph|Juan|Julia|Karen|Karl|Kevin|Klaus|Laura|Linda|Lisa|Louis|Lucia|Luis|Marco|Margaret|"
         "Maria|Marie|Mark|Martin|Mary|Michael|Michelle|Mohammed|Nancy|Olga|Patricia|Paul|Peter|Pierre|Richard|Robert|Sandra|"
         "Sarah|Sofia|Stefan|Steven|Susan|Thomas|Ursula|William|Wolfgang|Yusuf")
PLACES = "April|August|Austin|Charlotte|Florence|Georgia|Jordan|June|Paris|Sydney|Victoria|Virginia"
SURNAMES = ("Anderson|Bauer|Bernard|Brown|Davis|Dubois|Fernandez|Fischer|Garcia|Gonzalez|Hoffmann|Johnson|Jones|Khan|Lopez|Martinez|"
            "Meyer|Miller|Moore|Moreau|Muller|Rossi|Sanchez|Schmidt|Schneider|Smith|Taylor|Weber|Williams|Wilson")
SITES = ("Airport|Avenue|Beach|Bridge|Church|City|College|County|Harbour|Hospital|Hotel|Island|Museum|Park|River|Road|School|Square|"
         "State|Station|Street|Tower|University|Valley")
#: Stands for a dot or blank inside a match, so that the patterns need no repeated groups; those would
#: run out of stack on long texts. It is as long as what it replaces.
JOINT = "\ue000"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+\uE000-]))[A-Za-z0-9._%+\uE000-]++@[A-Za-z0-9-]++\uE000[A-Za-z0-9\uE000-]++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9][0-9\uE000]++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?!@)",
    "national": r"(?<![A-Za-z0-9+./_(-])\(?[0-9]{2,5}\)?[\x20./-]{0,2}[0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![A-Za-z0-9_@]|[./-][0-9])",
    "name": rf"(?<![A-Za-z-])(?=[A-Z])(?:{GIVEN}|{PLACES})\x20[A-Z][a-z]++",
}
#: Texts without such a place have no match of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){11}", "phone": r"\+[0-9]",
         "secret": r"[A-Za-z0-9+/_-]{20}", "national": r"[0-9]{3}[\x20.-]?[0-9]{3}", "name": PATTERNS["name"]}
OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words shortly before a span that speak for its kind.
CUES = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|pay|credit",
        "phone": "phone|call|tel|mobile|fax", "secret": "token|secret|key|password|passwd|bearer|credential",
        "national": r"(?:phone|call|tel|telephone|mobile|cell|fax|dial)(?:\x20(?:me|us|number))?(?:\x20(?:at|on|is))?",
        "name": "mr|mrs|ms|dr|name|dear|contact|signed|regards|author"}
#: Known names and prefixes: usual top-level domains, networks that belong to nobody, card issuers'
#: first digits, and country codes.
DOMAINS = r"\.(com|org|net|edu|gov|io|de|fr|es|it|uk|eu|info)$"
NETWORKS = r"^(0|10|127|169\.254|192\.168|22[4-9]|2[3-5][0-9])\."
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[4-7]|6)"
COUNTRIES = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"


def matches(text: Column, kind: str) -> Column:
    """The matches of a kind in a text, each with the length of the gap before it and some text around."""
    hinted = text.rlike(HINTS[kind])
    if kind in ("email", "card"):
        inside = r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])" if kind == "email" else r"(?<=[0-9])[\x20-](?=[0-9])"
        text = F.regexp_replace(F.translate(text, JOINT, ""), inside, JOINT)
    gaps = F.split(text, PATTERNS[kind])
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("found"), gaps.alias("gap"),
                         F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))
    return F.when(hinted, F.transform(
        F.filter(found, lambda x: x["found"].isNotNull()), lambda x, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("n"), F.length(x["gap"]).alias("gap"),
            F.length(x["found"]).alias("size"),
            F.translate(x["found"], JOINT, "." if kind == "email" else " ").alias("span"),
            F.right(x["gap"], F.lit(24)).alias("before"), F.left(x["next"], F.lit(1)).alias("after"))))


def by_kind(**choices: Column) -> Column:
    """The column given for the row's kind, or -1."""
    result = F.lit(-1)
    for kind, column in choices.items():
        result = F.when(F.col("kind") == KINDS.index(kind), column.cast("int")).otherwise(result)
    return result


def with_votes(spans: DataFrame) -> DataFrame:
    """`valid` for spans that pass their kind's check, the votes of the labelers, and coarse features.

    A vote is 1 for personal data, 0 against it, and -1 for none.
    """
    span, digits = F.col("span"), F.regexp_replace("span", "[^0-9]", "")
    share = F.length(digits) / F.length("span")
    cue = by_kind(**{kind: F.col("before").rlike(rf"(?i)(?<![a-z])({words})[^a-z]*$") for kind, words in CUES.items()})
    spans = spans.withColumn("valid", by_kind(
        email=F.lit(True), ip=span.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), phone=F.length(digits).between(9, 15),
        card=F.length(digits).between(12, 19) & F.call_function("luhn_check", digits), secret=F.lit(False)) == 1)
    surname = F.substring_index("span", " ", -1)
    return spans.withColumns({
        "by_format": F.when(F.col("kind") == KINDS.index("secret"), span.rlike(
            "^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(AKIA|ghp_|sk-|xox).+)$"))
        .when(F.col("kind") == KINDS.index("national"), span.rlike(r"^(\(|0[1-9]|[2-9][0-9]{2}[\x20.-][0-9]{3}[\x20.-][0-9]{4}$)"))
        .when(F.col("kind") == KINDS.index("name"), ~span.rlike(f"^({PLACES}) ")).otherwise(F.col("valid")).cast("int"),
        "by_cue": F.when(cue == 1, 1).when(F.col("kind").isin(KINDS.index("secret"), KINDS.index("national")), 0).otherwise(-1),
        "by_names": by_kind(email=span.rlike(DOMAINS), ip=~span.rlike(NETWORKS), card=digits.rlike(ISSUERS),
                            phone=span.rlike(COUNTRIES), secret=~span.rlike("[A-Za-z]{6}|[/_-].*[/_-]"),
                            name=F.when(surname.rlike(f"^({SURNAMES})$"), 1).when(surname.rlike(f"^({SITES})$"), 0).otherwise(-1)),
        "by_mixture": by_kind(secret=share.between(0.15, 0.95), national=span.rlike(r"[^0-9]")),
        "length": F.least(F.floor(F.length("span") / 8), F.lit(9)).cast("int"),
        "digits": F.floor(share * 4).cast("int"),
        "quoted": (F.right("before", F.lit(1)).isin("'", '"') & F.col("after").isin("'", '"')).cast("int")})


VOTES = ("by_format", "by_cue", "by_names", "by_mixture")
FEATURES = ("kind", "length", "digits", "quoted", "by_cue")
#: Kinds with a classifier of their own, and its features.
WIDER = ("national", "name")
WIDER_FEATURES = ("by_format", "by_cue", "by_names", "by_mixture", "length")


def reliabilities(patterns: Iterable[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[dict[tuple, float], list[float]]:
    """By expectation-maximisation over counted vote patterns: the probability of personal data for
    each pattern, and how often each labeler that votes is right."""
    counts = defaultdict(int)
    for votes, count in patterns:
        counts[votes] += count
    right, share, belief = [0.75] * len(VOTES), 0.5, {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = math.log(share), math.log(1 - share)
            for vote, r in zip(votes, right):
                if vote >= 0:
                    yes, no = yes + math.log(r if vote else 1 - r), no + math.log(1 - r if vote else r)
            belief[votes] = 1 / (1 + math.exp(min(no - yes, 700)))
        total = sum(counts.values())
        share = (1 + sum(belief[v] * n for v, n in counts.items())) / (2 + total)
        for j in range(len(right)):
            cast = [(v, n) for v, n in counts.items() if v[j] >= 0]
            agreed = sum(n * (belief[v] if v[j] else 1 - belief[v]) for v, n in cast)
            right[j] = min(max((3 + agreed) / (4 + sum(n for _, n in cast)), 0.55), 0.99)
    return belief, right


def classifier(rows: list, features: tuple[str, ...] = FEATURES) -> Column:
    """Log-odds of personal data from a span's features: naive Bayes, trained on the labelers' joint belief.

    `rows` has the counts of all combinations of votes and features, which are few at any size.
    """
    belief, _ = reliabilities((tuple(row[v] for v in VOTES), row["count"]) for row in rows)
    weights: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.5, 0.5])
    totals = [1.0, 1.0]
    for row in rows:
        yes = belief[tuple(row[v] for v in VOTES)]
        for side, share in enumerate((1 - yes, yes)):
            totals[side] += share * row["count"]
            for feature in features:
                weights[feature, row[feature]][side] += share * row["count"]
    odds = math.log(totals[1] / totals[0])
    score = F.lit(odds)
    for feature in features:
        for (name, value), (no, yes) in weights.items():
            if name == feature:
                score = score + F.when(F.col(feature) == value, math.log(yes / no) - odds).otherwise(0.0)
    return score


def likely(spans: DataFrame) -> Column:
    """Whether a span is more likely personal data than not, as learned from these spans; null for the fixed patterns."""
    rows = spans.where("kind is not null").groupBy(*dict.fromkeys(VOTES + FEATURES)).count().collect()
    wider = [KINDS.index(kind) for kind in WIDER]
    score = F.when(F.col("kind") == KINDS.index("secret"), classifier([row for row in rows if row["kind"] not in wider]))
    for kind in wider:
        score = score.when(F.col("kind") == kind, classifier([row for row in rows if row["kind"] == kind], WIDER_FEATURES))
    return score > 0


def candidates(texts: DataFrame) -> DataFrame:
    """All spans of the texts (`doc_id`, `row`, `text`) that may be personal data, with votes; one without kind if there is none."""
    none = F.array().cast("array<struct<kind:int,n:int,gap:int,size:int,span:string,before:string,after:string>>")
    rows = texts.select("doc_id", "row", F.explode_outer(
        F.concat(*(F.coalesce(matches(F.col("text"), kind), none) for kind in KINDS))).alias("x"))
    place = Window.partitionBy("row", "kind").orderBy("n")
    return kept(with_votes(
        rows.select("doc_id", "row", "x.*").repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(place))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document its `spans` of personal data, by place: kind, start, end and text of each.

    Emails, IP addresses, card and phone numbers that fit their pattern and pass its check are
    always reported, with `certain` true. Long codes (as secrets), phone numbers without a country code
    and full names with a common given name are reported if a classifier finds them more likely
    personal than not, and the latter two only where no certain span lies. It learns from labelers
    that look at the format, at cue words before the span, at known names, and at the mixture of
    characters. Places count characters from
    0, and `end` is exclusive. Null text counts as empty. Repeated rows give a row each, and other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    spans = candidates(texts)
    found = F.col("valid") | F.coalesce(likely(spans), F.lit(False))
    listed = F.when(found, F.struct((F.col("end") - F.col("size")).alias("start"), F.col("kind").alias("number"), "end",
                                    F.lit(list(REPORTED))[F.col("kind")].alias("kind"), F.col("valid").alias("certain"), "span"))
    certain = F.filter("spans", lambda x: x["certain"])
    alone = F.filter("spans", lambda x: (x["number"] <= KINDS.index("secret")) | ~F.exists(
        "certain", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return (spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(listed)).alias("spans"))
            .withColumn("certain", certain)
            .select("doc_id", F.transform(alone, lambda x: x.dropFields("number")).alias("spans")))
