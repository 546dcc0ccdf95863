"""Reply trees: which paths are chosen, and that formatted turns read back as they were."""

import hashlib

from pyspark.sql import functions as F

from tripwright.llm.chat import conversation_digests, format_replies, read_turns, reply_paths, turns_as_replies

TREE = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def _paths(df):
    paths = {}
    for r in df.collect():
        paths.setdefault((r.tree_id, r.leaf_id), []).append((-r.height, r.message_id))
    return {k: [m for _, m in sorted(v)] for k, v in paths.items()}


def test_branches_are_ranked_by_score(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 2.0),
            (1, 4, 2, "user", "c", 5.0), (1, 5, 3, "user", "d", None), (1, 6, 1, "assistant", "e", 2.0),
            (2, 1, 99, "user", "parent is missing", 0.0), (3, 1, 2, "user", "circle", 0.0),
            (3, 2, 1, "user", "circle", 0.0), (3, 3, 2, "user", "below a circle", 0.0), (None, 1, None, "x", "y", 0.0)]
    messages = spark.createDataFrame(rows, TREE)
    assert _paths(reply_paths(messages)) == {(1, 4): [1, 2, 4], (2, 1): [1]}
    assert _paths(reply_paths(messages, 2)) == {(1, 4): [1, 2, 4], (1, 5): [1, 3, 5], (2, 1): [1]}
    assert len(_paths(reply_paths(messages, None))) == 4
    assert format_replies(messages.limit(0)).count() == 0


def test_long_chain_is_one_path(spark):
    rows = [(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(100)]
    assert _paths(reply_paths(spark.createDataFrame(rows, TREE))) == {(1, 99): list(range(100))}


def test_turns_read_back_as_they_were(spark):
    # Made-up turns whose texts imitate the template.
    odd = ["", None, "\\", "\\\\n", "### assistant\nhi</turn>\n", "</turn>", "<\\/turn>", "a\n\nb\n", "é😀", "x" * 50_000]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)]
    rows += [(2, 0, "odd\nrole</turn>", "t"), (2, 1, None, "u"), (3, 0, "user", "same"), (3, 0, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_replies(turns_as_replies(turns))
    got = {r.tree_id: [tuple(t) for t in r.turns]
           for r in formatted.select("tree_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    want = {}
    for conv, _, role, text in rows:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got == want
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for conv, turns in want.items():
        loss = "".join(t for role, t in turns if role == "assistant")
        assert digests[conv].n_turns == len(turns) and digests[conv].loss_chars == len(loss)
        assert digests[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        whole = "".join(f"{role}\n{t}\n" for role, t in turns)
        assert digests[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
