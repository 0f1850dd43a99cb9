from touchback.llm.preferences import preference_pairs

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"
# The conversations are made up for the tests.
ASK, ANSWER = (0, "user", "How tall?"), (1, "assistant", "Very \U0001F600.")


def rows(pair_id, side, *turns):
    return [(pair_id, side, *turn, "extra") for turn in turns]


def test_prompts_completions_and_masks(spark):
    turns = [*rows(1, "chosen", ANSWER, ASK, (2, "user", "And wide?"), (3, "assistant", "Two."), ASK),
             *rows(1, "rejected", ASK, ANSWER, (2, "user", "And wide?"), (3, "assistant", "No idea."), (4, "user", None)),
             *rows(2, "chosen", ASK), *rows(2, "rejected", ASK), *rows(3, "chosen", ASK), *rows(4, "rejected", (None, None, None)),
             *rows(None, "chosen", ASK), *rows(5, "other", ASK)]
    found = {r.pair_id: r for r in preference_pairs(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert set(found) == {1, 2, 3, 4}
    first = found[1]
    assert first.n_shared == 3
    assert first.prompt == "<|user|>\nHow tall?<|end|>\n<|assistant|>\nVery \U0001F600.<|end|>\n<|user|>\nAnd wide?<|end|>\n"
    assert first.chosen == "<|assistant|>\nTwo.<|end|>\n"
    assert first.rejected == "<|assistant|>\nNo idea.<|end|>\n<|user|>\n<|end|>\n"
    assert [first.chosen[s.start:s.end] for s in first.chosen_mask] == ["Two.<|end|>\n"]
    assert [first.rejected[s.start:s.end] for s in first.rejected_mask] == ["No idea.<|end|>\n"]
    assert (found[2].n_shared, found[2].chosen, found[2].rejected) == (1, "", "")
    assert (found[3].n_shared, found[3].prompt, found[3].rejected) == (0, "", "")
    assert found[4].rejected == "<|user|>\n<|end|>\n"


def test_empty_table(spark):
    assert preference_pairs(spark.createDataFrame([], SCHEMA)).collect() == []
