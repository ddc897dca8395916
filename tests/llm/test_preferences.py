from cohortscope.llm.preferences import format_preferences

SHAPE = "pair_id long, turn long, role string, text string, prompt string"

# Made-up chat turns.
CHOSEN = [
    (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum 1 and 1?"), (1, 3, "assistant", "2"),
    (2, 5, "user", "Only"), (3, 0, None, None), (3, 1, "assistant", "a"), (4, 0, "user", "no partner"), (None, 0, "user", "x"),
    (5, 0, "user", "same"), (5, 0, "user", "same"),
]
REJECTED = [
    (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum 1 and 1?"), (1, 4, "assistant", "3"), (1, 5, "user", "No!"),
    (2, 0, "user", "Only"), (3, 0, None, ""), (3, 1, "assistant", "b"), (None, 0, "user", "x"), (5, 0, "user", "same"),
]


def sides(spark):
    return [spark.createDataFrame([(*r, "clash") for r in rows], SHAPE).repartition(3) for rows in (CHOSEN, REJECTED)]


def test_pairs(spark):
    found = {r.pair_id: r for r in format_preferences(*sides(spark)).collect()}
    assert set(found) == {1, 2, 3, 5}
    one = found[1]
    assert one.prompt_turns == 3
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nSum 1 and 1?<|end|>\n"
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\n", False), ("2<|end|>\n", True)]
    assert [s.train for s in one.rejected] == [False, True, False, False]
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert found[3].prompt == "<|unknown|>\n<|end|>\n"
    assert (found[5].prompt_turns, len(found[5].chosen), found[5].rejected) == (1, 2, [])


def test_no_python_in_the_plan_and_empty_tables(spark):
    chosen, rejected = sides(spark)
    result = format_preferences(chosen, rejected)
    assert "Python" not in result._jdf.queryExecution().toString()
    assert format_preferences(chosen.limit(0), rejected).count() == 0
