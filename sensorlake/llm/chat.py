"""Chat transcripts rebuilt from an event log and rendered for training.

A log row is one event: ``message`` opens a message with its first text,
``delta`` appends streamed text, ``edit`` replaces the text, ``regenerate`` starts
it over, ``delete`` removes the message.  Events are folded in sequence order;
the messages of a conversation are then rendered with their role and a loss mask.

Format of a turn: ``<|turn|>ROLE`` newline ``TEXT<|end|>`` newline.  Inside role and text every
backslash is doubled and ``<|`` is written ``<\\|``, so no text can forge a control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``: single backslashes occur only where a control string was broken."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("/\\/"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("/\\/"), F.lit("\n")))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log with columns ``conv_id``, ``message``, ``seq``, ``kind``, ``role``, ``text``.

    Returns ``conv_id``, ``message``, ``seq`` (of its first event), ``role`` (first one given) and ``text``.
    Events that tie on ``seq`` are taken in order of kind and text.  A NULL text adds nothing.
    A message whose last word is ``delete`` is left out; later events bring it back.
    """
    event = F.struct("seq", "kind", "text", "role")
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i))
    last = F.coalesce(F.array_max(resets), F.lit(0))
    live = F.slice("log", F.col("last") + 1, F.size("log"))
    return (
        log.withColumn("last", last)
        .filter(~F.get("log", F.col("last"))["kind"].eqNullSafe("delete"))
        .select("conv_id", "message", F.col("log")[0]["seq"].alias("seq"),
                F.get(F.filter(F.col("log.role"), lambda r: r.isNotNull()), F.lit(0)).alias("role"),
                F.array_join(F.transform(live, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"))
    )


def render_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds (start, length) in code points for each text of ``trained_role``, its end mark not
    included.  Messages come in order of ``seq`` (NULL first), ties by role and text.  A NULL role or
    text counts as empty; NULL is a conversation of its own.
    """
    head = F.concat(F.lit(TURN), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    order = ["seq", "role", "text", "message"]
    so_far = Window.partitionBy("conv_id").orderBy(*order)
    turns = (
        messages.select("conv_id", *order, head.alias("head"), body.alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("end", F.sum(F.length("turn").cast("long")).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - len(END) - F.length("body"))
    )
    span = F.when(F.col("role") == trained_role, F.struct("start", F.length("body").cast("long").alias("length")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("end", "turn", span.alias("span")))).alias("turns"))
    return grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
                          F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def parse_chats(formatted: Column) -> Column:
    """The (role, text) pairs of a rendered conversation, as they were before formatting."""
    turns = F.split(formatted, r"<\|end\|>\n")

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(head) + 2)
        return F.struct(_unescape_role(F.substr(head, F.lit(len(TURN) + 1))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def chat_digest(chats: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of rendered conversations, read back from the text and its loss spans."""
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        chats.select("conv_id", parse_chats(F.col("formatted")).alias("turns"), masked.alias("masked"), F.length("formatted").cast("long").alias("formatted_chars"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"), "formatted_chars")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render a table of finished turns (``conv_id``, ``turn``, ``role``, ``text``) and digest what was written.

    Each row becomes one ``message`` event of its own, so repeated rows stay repeated turns.
    """
    events = turns.select("conv_id", F.monotonically_increasing_id().alias("message"), F.col("turn").alias("seq"),
                          F.lit("message").alias("kind"), "role", "text")
    return chat_digest(render_chats(fold_events(events)))
