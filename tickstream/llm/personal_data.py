"""Personal data and credentials in texts, with Spark's own functions only.

Email addresses, IP addresses, card numbers and phone numbers follow fixed
patterns.  Keys and tokens, passwords of plain words, names, street addresses and
birth dates have no pattern that is sure, so they are found by weak supervision:

1. A loose pattern for each kind gives the candidates.
2. Labelers vote on each candidate: its format (regular expression), word lists such as
   first names (gazetteer), and what stands around it (context).
3. For each kind, expectation-maximisation over the vote patterns estimates how reliable
   each labeler is and how likely each pattern marks such data, without any label.
4. The final classifier is naive Bayes over features of the span itself (length,
   characters, what stands around it), trained on those estimates, so it also
   judges candidates on which the labelers disagree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.session import run_folder

#: Kinds in the order in which spans are listed. Possessive quantifiers find the same as greedy ones here, in bounded time and stack.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"(?:[0-9][\x20-]?){12}[0-9]", "phone": r"\+[0-9]"}
_BYTE = r"(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]))"
_AROUND = 40
_PIECE = 64
_SECRET = r"(?:password|passwd|passwort|passphrase|pwd|contraseña|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|auth|bearer)"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_YEAR = r"(?:19|20)[0-9]{2}"
_CAPITAL = r"\p{Lu}[\p{L}'-]+"
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herrn?|Frau|Sra?|Señora?|Mme|Monsieur|Madame)"
#: Frequent first names in English, French, German and Spanish.
_FIRST_NAMES = (
    "Alice Ana Andrea Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma Francisco Hans Isabelle Jack James Jane Jean Jennifer John José Juan Julia Karen Karl "
    "Klaus Laura Linda Lucas Luis Manuel Marc Maria María Marie Mark Martin Mary Michael Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).replace(" ", "|")


class Kind(NamedTuple):
    """A kind of data without a sure pattern.

    ``pattern`` finds candidates in texts that have a match of ``hint``.  Each labeler is
    a pattern for the candidate itself (``match``) or the text ``before`` or ``after`` it.
    ``hit`` and ``false`` are the shares of such data and of other candidates that a
    labeler is expected to vote on before any data is seen.
    """

    pattern: str
    hint: str
    labelers: dict[str, tuple[str, str]]
    hit: float = 0.6
    false: float = 0.02


KINDS = {
    "credential": Kind(
        r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+(?![@.][A-Za-z0-9])",
        "[0-9][A-Za-z_-]|[A-Za-z_-][0-9]",
        {
            "format": ("match", r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|(?:[0-9a-f]{2}){8,}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})$"),
            "named": ("before", rf"(?i){_SECRET}\W{{0,6}}$"),
            "assigned": ("before", r"[=:][\x20]?[\"'`]?$|[\"'`]$"),
            "mixed": ("match", r"^(?=.{12})(?:(?:[^0-9]*[A-Za-z](?=[0-9])|[^A-Za-z]*[0-9](?=[A-Za-z]))){3}"),
        },
    ),
    # What a credential's name is given, where the pattern above does not see it: plain words, or parts joined by dots, slashes or plus signs.
    "passphrase": Kind(
        rf"(?i)(?<![A-Za-z]){_SECRET}[\"'`]?\x20{{0,2}}[:=]\x20{{0,2}}[\"'`]?(?!(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{{8,}}+(?:[\s\"'`,;]|$))[^\s\"'`,;]{{6,}}+",
        rf"(?i){_SECRET}[\"'`]?\x20{{0,2}}[:=]",
        {
            "quoted": ("match", r"[\"'`][^\"'`]+$"),
            "assigned": ("match", r"="),
            "long": ("match", r"[^\s\"'`:=]{10,}$"),
            "joined": ("match", r"[A-Za-z0-9][./+!$#&*-][^\s\"'`]*$"),
        },
    ),
    "name": Kind(
        rf"(?<!\p{{L}})(?!{_TITLE}\b){_CAPITAL}(?:\x20\p{{Lu}}\.)?(?:\x20{_CAPITAL}){{1,2}}+",
        r"\p{Lu}\p{Ll}+ \p{Lu}",
        {
            "title": ("before", rf"(?:^|[^\p{{L}}]){_TITLE}\.?\x20$"),
            "introduced": ("before", r"(?i)(?:my name is|full name|(?:^|\W)name|contact|signed(?: by)?|regards|sincerely|attn|ich heiße|me llamo|je m'appelle)[\s:=,\"'.]{1,4}$"),
            "first name": ("match", rf"^(?:{_FIRST_NAMES})\x20"),
        },
        hit=0.3,
        false=0.002,
    ),
    "address": Kind(
        rf"(?<![\w.])[0-9]{{1,5}}[A-Za-z]?\x20(?:{_CAPITAL}\x20){{1,3}}?(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Way)\b"
        rf"|\p{{Lu}}[\p{{L}}-]+(?:straße|strasse|weg|platz|allee)\x20[0-9]{{1,4}}\b|\b(?:Calle|Avenida|Plaza|Rue|Boulevard)\x20(?:[\p{{L}}'-]+\x20){{0,3}}{_CAPITAL},?\x20[0-9]{{1,5}}\b",
        r"[0-9]{1,5}[A-Za-z]? \p{Lu}|(?:straße|strasse|weg|platz|allee) [0-9]|(?:Calle|Avenida|Plaza|Rue|Boulevard) ",
        {
            "street": ("match", r"^[0-9]|(?:straße|strasse|platz|allee)\x20|^(?:Calle|Avenida|Rue)"),
            "introduced": ("before", r"(?i)(?:address|adresse|dirección|lives? (?:at|in)|ship(?:ped)? to|wohnhaft|domicilio)\W{0,3}(?:is\x20|in\x20|en\x20)?$"),
            "post code": ("after", r"^[^\n]{0,25}?\b(?:[0-9]{5}|[A-Z]{1,2}[0-9]{1,2}[A-Z]?\x20[0-9][A-Z]{2})\b"),
        },
    ),
    "birth_date": Kind(
        rf"(?<![0-9./-])(?:[0-9]{{1,2}}([./-])[0-9]{{1,2}}\1{_YEAR}|{_YEAR}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}\x20{_MONTH}\x20{_YEAR}|{_MONTH}\x20[0-9]{{1,2}},?\x20{_YEAR})(?![0-9])",
        rf"[./\x20-]{_YEAR}|{_YEAR}-[0-9]",
        {
            "born": ("before", r"(?i)(?:(?:^|\W)born|birth|(?:^|\W)dob|geboren|geburtsdatum|(?:^|\W)geb\.|(?:^|\W)née?|naissance|nacid[oa]|nacimiento)[^.\n0-9]{0,20}$"),
            "field": ("before", r"(?i)(?:birth|dob|geb|naissance|nacimiento)[^:=\n]{0,12}[:=]\x20?[\"']?$"),
            "age": ("after", r"(?i)^[^.\n]{0,12}\b(?:aged?|years old|jahre alt|años|ans)\b"),
        },
        hit=0.3,
        false=0.002,
    ),
}


def _with(value: Column, f) -> Column:
    """``f`` of ``value``, which is computed once however often ``f`` uses it."""
    return F.get(F.transform(F.array(value), f), 0)


def _totals_before(numbers: Column) -> Column:
    """The sum of the numbers before each one of a filled array.

    Every step of an ``aggregate`` copies its state, which may thus hold no array of
    results.  So sums of short pieces come first, then those of the numbers within each.
    """
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x)

    def by_pieces(xs: Column) -> Column:
        pieces = F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / _PIECE).cast("int"))
        first = lambda piece: piece * _PIECE + 1
        within = lambda piece, before: F.transform(F.sequence(F.lit(0), F.least(F.lit(_PIECE), F.size(xs) - piece * _PIECE) - 1), lambda k: before + total(F.slice(xs, first(piece), k)))
        spread = lambda sums: F.flatten(F.transform(pieces, lambda piece: _with(total(F.slice(sums, 1, piece)), lambda before: within(piece, before))))
        return _with(F.transform(pieces, lambda piece: total(F.slice(xs, first(piece), _PIECE))), spread)

    return _with(numbers, by_pieces)


def _places(df: DataFrame, kind: str, pattern: str, hint: str, around: int = 0) -> DataFrame:
    """Add column ``kind``: start, end and text of every match, leftmost first; positions in code points.

    With ``around``, what stands before and after each match follows, up to so many characters.
    """
    has = F.col("text").rlike(hint)
    df = df.withColumn("_found", F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    df = df.withColumn("_gaps", F.when(F.size("_found") > 0, F.split("text", pattern, -1)))
    match, gap, each = lambda i: F.get("_found", i), lambda i: F.get("_gaps", i), F.sequence(F.lit(0), F.size("_found") - 1)

    def span(i: Column, before: Column) -> Column:
        start = before + F.length(gap(i))
        parts = [start.alias("start"), (start + F.length(match(i))).alias("end"), match(i).alias("match")]
        if around:
            left = F.concat(F.coalesce(match(i - 1), F.lit("")), gap(i))
            parts += [F.right(left, F.lit(around)).alias("before"), F.left(gap(i + 1), F.lit(around)).alias("after")]
        return F.struct(*parts)

    # The text is gap, match, gap, match and so on, so lengths give the positions.
    before = _totals_before(F.transform(each, lambda i: F.length(gap(i)) + F.length(match(i))))
    placed = F.when(F.size("_found") > 0, _with(before, lambda totals: F.transform(each, lambda i: span(i, F.get(totals, i)))))
    none = F.array().cast("array<struct<start:int,end:int,match:string" + (",before:string,after:string>>" if around else ">>"))
    return df.withColumn(kind, F.coalesce(placed, none)).drop("_found", "_gaps")


def _valid(kind: str, span: Column) -> Column:
    match = span["match"]
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _written(kind: str, span: Column) -> Column:
    return F.concat_ws(":", F.lit(kind), span["start"].cast("string"), span["end"].cast("string"))


def _only_span(f, kind: str):
    """``f`` for one kind, as a function of the span alone."""
    return lambda span: f(kind, span)


def _spans(kinds: tuple[str, ...]) -> Column:
    """All spans as ``kind:start:end``, by kind and then start, joined by commas."""
    return F.concat_ws(",", F.concat(*[F.transform(kind, _only_span(_written, kind)) for kind in kinds]))


def _votes(candidates: DataFrame) -> DataFrame:
    """Add ``votes``, a 0 or 1 from each labeler of the candidate's kind, and the span's own ``features``."""
    token = F.col("match")
    votes = F.lit("")
    for kind, (_, _, labelers, *_) in KINDS.items():
        own = F.concat(*[F.when(F.col(where).rlike(pattern), "1").otherwise("0") for where, pattern in labelers.values()])
        votes = F.when(F.col("kind") == kind, own).otherwise(votes)
    changes = F.regexp_count(token, F.lit(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"))
    charset = F.when(token.rlike("^[0-9a-f]+$"), "hex").when(token.rlike("^[0-9A-Z]+$"), "upper").when(token.rlike("^[0-9a-z]+$"), "lower").otherwise("other")
    features = F.array(
        F.concat(F.lit("length "), F.least(F.lit(10), F.expr("length(match) div 4")).cast("string")), F.concat(F.lit("characters "), charset),
        F.concat(F.lit("changes "), F.least(F.lit(6), changes).cast("string")), F.concat(F.lit("before "), F.regexp_extract("before", r"([=:\"'`/#]?)$", 1)),
    )
    return candidates.select("*", votes.alias("votes"), features.alias("features"))


def estimate_labels(patterns: dict[tuple[int, ...], int], expected_hit: float, expected_false: float, rounds: int = 200) -> dict[tuple[int, ...], float]:
    """Probability that each vote pattern of a kind marks such data, by expectation-maximisation.

    ``patterns`` counts the candidates with each pattern.  Labelers are taken to err
    independently.  Their estimated shares of votes are drawn to the expected ones; else
    two sorts of credentials, say, could pass for a class each.
    """
    weight, labelers = 0.5 * sum(patterns.values()) + 1, range(len(next(iter(patterns))))
    chance = {p: (sum(p) + 0.5) / (len(p) + 1) for p in patterns}
    for _ in range(rounds):
        yes = sum(n * chance[p] for p, n in patterns.items())
        no = sum(patterns.values()) - yes
        hit = [(sum(n * chance[p] for p, n in patterns.items() if p[k]) + expected_hit * weight) / (yes + weight) for k in labelers]
        false = [(sum(n * (1 - chance[p]) for p, n in patterns.items() if p[k]) + expected_false * weight) / (no + weight) for k in labelers]
        for p in patterns:
            odds = math.log((yes + 1) / (no + 1)) + sum(math.log(h / f) if v else math.log((1 - h) / (1 - f)) for v, h, f in zip(p, hit, false))
            chance[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def _log_odds(chance: float) -> float:
    return math.log(max(chance, 1e-6) / max(1 - chance, 1e-6))


def _classified(voted: DataFrame) -> DataFrame:
    """The candidates that the final classifier of their kind accepts."""
    # At most one row for each combination of a kind's votes, and one for each value of a feature.
    patterns = defaultdict(dict)
    for kind, votes, n in voted.groupBy("kind", "votes").count().collect():
        patterns[kind][tuple(map(int, votes))] = n
    if not patterns:
        return voted.limit(0)
    chances = {kind: estimate_labels(found, KINDS[kind].hit, KINDS[kind].false) for kind, found in patterns.items()}
    by_votes = [(f"{kind} {''.join(map(str, p))}", c) for kind, found in chances.items() for p, c in found.items()]
    key = F.concat_ws(" ", "kind", "votes")
    chance = F.create_map(*[F.lit(x) for pair in by_votes for x in pair])[key]
    counts = voted.select("kind", chance.alias("chance"), F.explode("features").alias("f")).groupBy("kind", "f").agg(F.sum("chance"), F.sum(1 - F.col("chance"))).collect()
    yes = {kind: sum(n * chances[kind][p] for p, n in found.items()) for kind, found in patterns.items()}
    no = {kind: sum(found.values()) - yes[kind] for kind, found in patterns.items()}
    by_feature = [(f"{kind} {f}", math.log((a + 0.5) / (yes[kind] + 1)) - math.log((b + 0.5) / (no[kind] + 1))) for kind, f, a, b in counts]
    odds = F.create_map(*[F.lit(x) for pair in by_feature for x in pair])
    # The labelers' estimate comes first, and each feature of the span shifts its odds.
    start = F.create_map(*[F.lit(x) for name, c in by_votes for x in (name, _log_odds(c))])[key]
    return voted.where(F.aggregate("features", start, lambda total, f: total + odds[F.concat_ws(" ", "kind", f)]) > 0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of every document of ``docs`` (doc_id, text; more columns are ignored); a null text is empty.

    Columns ``email``, ``ip``, ``card``, ``phone`` and those named in ``KINDS`` are arrays
    of (start, end, match) in text order, in code points with exclusive ends.  A
    ``passphrase`` span begins with the name that it is given to.
    """
    folder = run_folder(docs.sparkSession, "personal-data")
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        df = _places(df, kind, pattern, _HINTS[kind]).withColumn(kind, F.filter(kind, _only_span(_valid, kind)))
    for kind, (pattern, hint, *_) in KINDS.items():
        df = _places(df, kind, pattern, hint, _AROUND)
    df.drop("text").write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    of_kind = lambda kind: found.where(F.size(kind) > 0).select("doc_id", F.lit(kind).alias("kind"), F.inline(kind))
    candidates = reduce(DataFrame.unionByName, map(of_kind, KINDS))
    is_kind = lambda kind: F.when(F.col("kind") == kind, F.struct("start", "end", "match"))
    spans = _classified(_votes(candidates)).groupBy("doc_id").agg(*[F.sort_array(F.collect_list(is_kind(kind))).alias(kind) for kind in KINDS])
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return found.drop(*KINDS).join(spans, "doc_id", "left").withColumns({kind: F.coalesce(kind, none) for kind in KINDS})


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(kind).cast("long").alias(f"n_{kind}")
    base = _spans(tuple(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(base, 256).alias("base_sha256"), _spans((*PATTERNS, *KINDS)).alias("spans"), *map(count, KINDS))
