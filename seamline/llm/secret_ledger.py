"""Secrets in a corpus, scanned once per distinct text and rule version.

Every text version is addressed by the hash of its content.  A ledger, an
append-only Parquet folder, records which contents were scanned by which rules
and what was found.  A scan reads only contents that the ledger lacks, or lacks
for a rule's present version, and then joins the findings back to all rows that
hold the content.  All of it is DataFrame work.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.arrays import in_blocks, let, running


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of its groups.

    Matches are leftmost and do not overlap; those that are too short are
    dropped after matching.  ``hint``, where given, is a text that every match
    holds, by which most texts are passed over without matching.  Raise
    ``version`` with every change, so that known texts are scanned again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str = ""
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: What may stand between the lines of a key: no base64, or a line break as markup or source code writes it.
_GAP = r"(?:\\+[nrt]|<br\x20?/?>|[^A-Za-z0-9+/=<\\-]|[<\\])"
#: A private key from its first to its last line.  Without a last line of its own it ends with its base64 text: lines of
#: 20 characters or more, of which any may be broken in two, and a shorter one behind them or at the end of the text.
#: Possessive repeats keep long keys off the stack and the search linear.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}*+(?:Proc-Type:\x20*4,ENCRYPTED|DEK-Info:\x20*[A-Z0-9-]+,[0-9A-Fa-f]+))*+"
    rf"(?:(?:{_GAP}*+(?:[A-Za-z0-9+/=]{{1,19}}{_GAP}++)?[A-Za-z0-9+/=]{{20,}}+)++(?:{_GAP}++[A-Za-z0-9+/=]++)?+"
    rf"|{_GAP}*+[A-Za-z0-9+/=]++\s*+\z)?+)")

#: In the order in which findings with the same start are listed.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, "AKIA"),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", PRIVATE_KEY, 0, 1, "PRIVATE KEY-----", version=2),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40, "_"),
)

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER_SCHEMA = f"blob string, rules array<string>, spans {SPANS}"


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule in ``text``, in code points from 0 with exclusive ends.

    The text between matches and the matches themselves add up to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    none = F.array().cast(SPANS)

    def measured(gap: Column, match: Column) -> Column:
        secret = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), (F.length(secret) >= rule.least).alias("kept"))

    def placed(found: Column) -> Column:
        before = running(F.transform(found, lambda m: m["gap"] + m["size"]), lambda x, y: x + y)
        spans = F.zip_with(found, F.slice(before, 1, F.size(found)), lambda m, at: F.when(m["kept"], F.struct(
            (at + m["gap"]).alias("start"), F.lit(rank).alias("rank"), (at + m["gap"] + m["size"]).alias("end"),
            F.lit(rule.kind).alias("kind"))))
        return F.filter(spans, lambda span: span.isNotNull()).cast(SPANS)

    found = let(matches, lambda m: F.zip_with(F.slice(between, 1, F.size(m)), m, measured))
    candidate = text.contains(rule.hint) if rule.hint else F.lit(True)
    return F.when(candidate & text.rlike(rule.pattern), let(found, placed)).otherwise(none)


def _ledger(documents: DataFrame, path: str) -> DataFrame | None:
    try:
        return documents.sparkSession.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan(documents: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Bring the ledger at path ``ledger`` up to date with all texts of ``documents``.

    Null texts count as empty.  A stopped scan adds nothing and can be repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = (documents.select(text.alias("content")).where("content <> ''")
             .withColumn("blob", F.sha2("content", 256)))
    current = F.array(*(F.lit(r.key) for r in rules))
    known = _ledger(documents, ledger)
    if known is not None:
        seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(
            F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
        blobs = blobs.where(F.size("rules") > 0)
    else:
        blobs = blobs.withColumn("rules", current)
    # One copy of each content is kept before the shuffle as well, so a content that very many rows share is no hot key.
    unseen = blobs.groupBy("blob").agg(F.first("content").alias("content"), F.first("rules").alias("rules"))
    spans = F.concat(*(F.when(F.array_contains("rules", r.key), rule_spans(F.col("content"), r, k))
                       .otherwise(F.array()) for k, r in enumerate(rules)))
    unseen.select("blob", "rules", F.array_sort(spans).alias("spans")).write.mode("append").parquet(ledger)


def findings(documents: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``secret_spans``: (start, rank, end, kind) by start, then in the order of ``rules``.

    A column of that name is replaced.  Repeated rows each get their findings.
    """
    now = F.array(*(F.lit(r.key) for r in rules))
    kinds = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.key)))
    ranks = F.create_map(*(F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)))
    found = (_ledger(documents, ledger).where(F.size("spans") > 0)
             .select("blob", "rules", F.explode("spans").alias("s"))
             .where(F.arrays_overlap("rules", now) & F.array_contains("rules", kinds[F.col("s.kind")]))
             .select("blob", F.struct("s.start", ranks[F.col("s.kind")].alias("rank"), "s.end", "s.kind").alias("s"))
             .groupBy(F.col("blob").alias("__blob")).agg(F.array_sort(F.collect_set("s")).alias("__spans")))
    others = [c for c in documents.columns if c != "secret_spans"]
    return (documents.withColumn("__blob", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
            .join(found, "__blob", "left")
            .select(*others, F.coalesce("__spans", F.array().cast(found.schema["__spans"].dataType))
                    .alias("secret_spans")))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every run of overlapping spans replaced by ``mark``; ``spans`` are in order of their starts."""
    def kept(found: Column) -> Column:
        """Start and end of what lies between the runs of spans, the text's end included."""
        covered = running(F.transform(found, lambda s: s["end"]), lambda x, y: F.greatest(x, y))
        starts = F.concat(F.transform(found, lambda s: s["start"]), F.array(F.length(text)))
        gaps = F.zip_with(covered, starts, lambda at, start: F.struct(at.alias("start"), start.alias("end")))
        return F.filter(gaps, lambda gap: gap["end"] >= gap["start"])

    def pieces(gaps: Column) -> Column:
        # A substring is found by counting from the start of its text, so each block of gaps gets its own stretch of it.
        first, last = gaps[0]["start"], F.element_at(gaps, -1)["end"]
        return let(F.substring(text, first + 1, last - first), lambda stretch: F.transform(
            gaps, lambda gap: F.substring(stretch, gap["start"] - first + 1, gap["end"] - gap["start"])))

    parts = F.flatten(F.transform(in_blocks(let(spans, kept)), pieces))
    return F.when(F.size(spans) > 0, F.array_join(parts, mark)).otherwise(text)
