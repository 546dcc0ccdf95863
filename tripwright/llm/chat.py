"""Reply trees formatted as conversations, one per chosen root-to-leaf path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwright.llm.columns import sha256_hex
from tripwright.llm.storage import written

TURN_START, TURN_END = "### ", "</turn>\n"
#: A backslash is doubled first, so a single one marks an escape.
ESCAPES = (("\\", "\\\\"), ("</turn>", "<\\/turn>"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "<\\n>"))


def _replaced(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escaped(text: Column, escapes=ESCAPES) -> Column:
    return _replaced(F.coalesce(text, F.lit("")), escapes)


def unescaped(text: Column, escapes=ESCAPES) -> Column:
    return _replaced(text, [(new, old) for old, new in reversed(escapes)])


def turns_as_replies(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Linear conversations as reply trees: each row answers the one before it.

    Rows of one turn follow each other by role and text, repeated rows included.
    """
    order = Window.partitionBy("tree_id").orderBy("turn", "role", "text")
    return (turns.select(F.col(id_col).alias("tree_id"), F.col(turn_col).alias("turn"), "role", "text")
            .withColumn("message_id", F.row_number().over(order).cast("long"))
            .select("tree_id", "message_id",
                    F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def reply_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree, one row per message on a path.

    Returns ``tree_id``, ``leaf_id``, ``message_id`` and ``height`` (0 at the leaf).
    Self-joins double the length of every jump towards the root, so a chain of n
    replies takes about log2(n) joins. Paths rank by the sum of their scores (null
    is 0), then by leaf; ``paths_per_tree=None`` keeps all.

    A parent that is null or missing makes a root. Messages without a tree or an id
    are left out, and so are those whose parents run in a circle: they have no root.
    """
    nodes = written(messages.where("tree_id is not null and message_id is not null")
                    .select("tree_id", "message_id", "parent_id",
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
                    .dropDuplicates(["tree_id", "message_id"]), "messages")
    up = nodes.select("tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("to"))
    known = nodes.select("tree_id", F.col("message_id").alias("to"))
    jumps = [written(up.join(known, ["tree_id", "to"], "left_semi")
                     .select("tree_id", "node", "to"), "jumps")]
    leaves = nodes.join(jumps[0].select("tree_id", F.col("to").alias("message_id")),
                        ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id",
                          F.lit(0).cast("long").alias("height"))
    longest = nodes.count()
    while not jumps[-1].isEmpty():
        if 2 ** (len(jumps) - 1) > longest:  # only circles are that long
            rootless = jumps.pop().select("tree_id", F.col("node").alias("leaf_id"))
            paths = paths.join(rootless, ["tree_id", "leaf_id"], "left_anti")
            break
        last = jumps[-1]
        jumps.append(written(
            last.join(last.select("tree_id", F.col("node").alias("to"), F.col("to").alias("far")),
                      ["tree_id", "to"]).select("tree_id", "node", F.col("far").alias("to")), "jumps"))
    for k, jump in enumerate(jumps):
        paths = written(paths, "paths")
        step = jump.withColumnRenamed("node", "message_id")
        paths = paths.union(paths.join(step, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("to").alias("message_id"), F.col("height") + 2 ** k))
    if paths_per_tree is None:
        return paths
    paths = written(paths, "paths")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = (paths.join(nodes, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id")
              .agg(F.sum("score").alias("score")).withColumn("rank", F.row_number().over(best))
              .where(F.col("rank") <= paths_per_tree).select("tree_id", "leaf_id"))
    return paths.join(chosen, ["tree_id", "leaf_id"], "left_semi")


def format_replies(messages: DataFrame, paths_per_tree: int | None = 1,
                   loss_role: str = "assistant") -> DataFrame:
    """Each chosen path of ``messages`` as one training conversation.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text``
    and ``score``. Returns ``tree_id``, ``leaf_id``, ``formatted`` and ``segments``,
    the same text in pieces that say whether they count towards the loss: those are
    the texts of ``loss_role``. A null role or text is an empty one. The markers of
    the template are escaped inside texts, so ``read_turns`` returns what went in.
    A conversation is one value and therefore has to fit into memory.
    """
    texts = messages.select("tree_id", "message_id", "role", "text").dropDuplicates(
        ["tree_id", "message_id"])
    start = F.concat(F.lit(TURN_START), escaped(F.col("role"), ROLE_ESCAPES), F.lit("\n"))
    learned = F.coalesce(F.col("role") == loss_role, F.lit(False))
    turn = F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
        (start, F.lit(False)), (escaped(F.col("text")), learned), (F.lit(TURN_END), F.lit(False)))))
    return (reply_paths(messages, paths_per_tree).join(texts, ["tree_id", "message_id"])
            .select("tree_id", "leaf_id", F.struct((-F.col("height")).alias("at"),
                                                   turn.alias("turn")).alias("x"))
            .groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list("x")).alias("x"))
            .select("tree_id", "leaf_id", F.flatten("x.turn").alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of ``role`` and ``text``."""
    blocks = F.split(formatted, TURN_END)
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda block: F.struct(
        unescaped(F.substring(F.substring_index(block, "\n", 1), len(TURN_START) + 1, 1 << 30),
                  ROLE_ESCAPES).alias("role"),
        unescaped(F.substr(block, F.char_length(F.substring_index(block, "\n", 1)) + 2)).alias("text")))


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Checksums of what can be read back from formatted conversations.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    """
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescaped(s["text"])))
    return (formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", loss)
            .select(F.col("tree_id").alias(id_col), F.size("turns").cast("long").alias("n_turns"),
                    sha256_hex(turns).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"),
                    sha256_hex(F.col("loss")).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
