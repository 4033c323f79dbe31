"""Source mixing against its budget, and role recovery on made-up transcripts."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.llm import chat, mixing


def budgets(spark, leaves, weights, budget, epochs=1):
    table = spark.createDataFrame(leaves, "a string, b string, tokens long")
    rows = mixing.leaf_budgets(table, ["a", "b"], weights, budget, epochs).collect()
    return {(r.a, r.b): round(r.budget) for r in rows}


def test_a_shortage_goes_to_siblings_before_the_level_above(spark):
    leaves = [("x", "p", 10), ("x", "q", 500), ("y", "r", 500)]
    assert budgets(spark, leaves, {}, 200) == {("x", "p"): 10, ("x", "q"): 90, ("y", "r"): 100}
    leaves = [("x", "p", 10), ("x", "q", 20), ("y", "r", 500)]
    assert budgets(spark, leaves, {}, 200) == {("x", "p"): 10, ("x", "q"): 20, ("y", "r"): 170}
    assert budgets(spark, leaves, {"a": {"x": 1, "y": 0}}, 200, 2) == {("x", "p"): 20, ("x", "q"): 40, ("y", "r"): 0}


def test_a_branch_that_may_not_be_used_passes_its_share_on(spark):
    leaves = [("x", "p", 1000), ("x", "q", 10), ("y", "r", 500)]
    assert budgets(spark, leaves, {"b": {"p": 0, "q": 1, "r": 1}}, 200) == {("x", "p"): 0, ("x", "q"): 10, ("y", "r"): 190}


def test_leaves_fill_their_budget_over_whole_and_partial_epochs(spark):
    rows = [(k, "word " * (1 + k % 7), "big" if k % 3 else "small") for k in range(600)] + [(None, None, None), (7, "", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixture(docs, {"source": F.col("source")}, {"source": {"big": 1, "small": 2}}, seed=4)
    spent = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    total = sum(len((text or "").split()) for _, text, _ in rows)
    assert 0 <= total / 3 - spent["big"] < 8 and 0 <= 2 * total / 3 - spent["small"] < 8
    epochs = Counter((r.doc_id, r.epoch) for r in mixed.where("source = 'small' and text <> ''").collect())
    assert max(epochs.values()) == 1
    assert len({doc for doc, epoch in epochs if epoch == 0}) == 200
    again = mixing.mixture(docs.repartition(7), {"source": F.col("source")}, {"source": {"big": 1, "small": 2}}, seed=4)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))
    assert mixing.mixture(docs.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_roles_are_recovered_where_marks_are_missing(spark):
    # Made-up chats: questions and requests from the user, longer answers from the assistant.
    def turns(k, marked):
        asked, told = f"What is item {k}?" if k % 2 else f"Describe item {k}\nand be brief", f"Item {k} is described here.\nIt has several parts that are listed below."
        return [("user", ("User: " if marked else "") + asked), ("assistant", "Assistant: " + told)] * 3

    known = spark.createDataFrame([(k, turns(k, k % 4 != 0)) for k in range(40)], "id int, turns array<struct<role:string,text:string>>")
    model = chat.fit(known)
    text = "\n\n".join(part for _, part in turns(99, False))
    rows = spark.createDataFrame([(0, text), (1, None), (2, " \n "), (3, "### Human:\nhello\n### AI:\nhi")], "id int, text string")
    parsed = {r.id: r for r in rows.select("id", chat.parse(F.col("text"), model).alias("turns")).withColumn("flat", chat.render(F.col("turns"))).collect()}
    assert [t.role for t in parsed[0].turns] == ["user", "assistant"] * 3
    assert parsed[0].turns[1].text.startswith("Item 99 is") and parsed[1].turns == parsed[2].turns == []
    assert parsed[3].flat == "<|user|>\nhello\n<|assistant|>\nhi"


def test_turns_keep_indentation_and_blank_lines(spark):
    # A made-up chat about code.
    asked, told = "Why does this fail?\n\n    if x:\n        run()  ", "  It needs a value.\n\n\nSet x first.\n"
    known = spark.createDataFrame([([("user", "User: " + asked), ("assistant", "Assistant: " + told)] * 3,)] * 9, "turns array<struct<role:string,text:string>>")
    turns = chat.fit(known).turns(f"User: {asked}\n\nAssistant: {told}\n\nUser:\n{asked}")
    assert turns == [{"role": "user", "text": asked}, {"role": "assistant", "text": told}, {"role": "user", "text": asked}]
