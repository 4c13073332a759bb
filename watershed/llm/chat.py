"""Dialogues rendered from the perspective of each participant.

A dialogue between several people yields one training example for each of
them: that speaker is the assistant, the others are named users, and the
mask marks what the assistant said. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watershed.session import read_raw

#: Characters after which a dialogue goes on in another row, so that a row fits in memory.
PART_CHARS = 4_000_000
_KEYS = ("conv_id", "speaker", "part")
_END = "<|end|>\n"


def _header(role: Column, name: Column) -> Column:
    """The line that opens a message, as in ``<|user|> anna``."""
    return F.concat(F.lit("<|"), role, F.lit("|>"), F.when(role == "user", F.concat(F.lit(" "), name)).otherwise(""),
                    F.lit("\n"))


def _plain(c: Column) -> Column:
    """Text in which no marker can begin, so that no message can pose as another one."""
    return F.replace(c, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, system: str = "system", part_chars: int = PART_CHARS) -> DataFrame:
    """Each dialogue as a whole, once for each participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and
    ``mask``: the stretches of ``text`` that the assistant said, as start
    and end in characters.

    System messages belong to every perspective and have none of their
    own. A message without a speaker is a user's without a name; a null
    text is an empty message. ``<|`` in a message or name becomes ``< |``,
    and a line break in a name a space. Repeated rows stay. Messages with the same
    turn number are ordered by speaker and text; those without a number
    come last.

    ``part`` is 0, except in a dialogue of more than ``part_chars``
    characters, which no row could hold at any length. It goes on in parts
    with rising numbers, between messages and in the same order; each
    opens with the dialogue's first system message, if that came before.
    ``n_turns`` does not count this repetition.
    """
    rows = turns.select("conv_id", "turn", "role", _plain(F.coalesce("text", F.lit(""))).alias("text"))
    people = rows.where(F.col("role").isNotNull() & (F.col("role") != system)).select(
        F.col("conv_id").alias("c"), F.col("role").alias("speaker")).distinct()
    seen = rows.join(people, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("role") == system, "system").otherwise("user")
    seen = seen.withColumns({"own": own, "header": _header(role, _plain(F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")))})

    order = Window.partitionBy("conv_id", "speaker").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("header") + F.length("text") + len(_END)
    opening = F.first(F.when(F.col("role") == system, F.col("text")), ignorenulls=True)
    placed = seen.withColumns({"at": F.coalesce(F.sum(size).over(before), F.lit(0)), "opening": opening.over(before)})
    placed = placed.withColumn("part", F.floor(F.col("at") / part_chars))

    message = F.struct("at", "own", F.length("header").alias("skip"), F.length("text").alias("size"),
                       F.concat("header", "text", F.lit(_END)).alias("line"))
    repeated = F.when(F.col("part") > 0, F.struct("at", "opening"))
    grouped = placed.groupBy(*_KEYS).agg(F.sort_array(F.collect_list(message)).alias("said"), F.min(repeated).alias("first"))
    lead = F.coalesce(F.concat(_header(F.lit("system"), F.lit("")), F.col("first.opening"), F.lit(_END)), F.lit(""))
    shift = F.length(lead) - F.col("said")[0]["at"]

    def span(x: Column) -> Column:
        start = x.at + x.skip + shift
        return F.struct(start.alias("start"), (start + x.size).alias("end"))

    return grouped.select("conv_id", "speaker", "part", F.size("said").cast("long").alias("n_turns"),
                          F.concat(lead, F.array_join("said.line", "")).alias("text"),
                          F.transform(F.filter("said", lambda x: x.own), span).alias("mask"))


def run_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue from the perspective of each of its participants."""
    return rotate_perspectives(read_raw(spark, data_dir, "conversations"))
