from cuvee.llm.preference_chat import format_preferences, gather_turns

TURNS = "array<struct<turn:int,role:string,text:string>>"


def texts(segments):
    return [(s["text"], s["trained"]) for s in segments]


def test_pairs_share_their_prompt(spark):
    # Made-up conversations.
    start = [(0, "system", "Be brief."), (1, "user", "Hi")]
    rows = [
        (1, start + [(2, "assistant", "Hello!")], start + [(2, "assistant", "What?"), (3, "user", "Oh")]),
        (2, start, start),
        (3, start, start + [(2, None, None)]),
        (4, None, start[:1]),
        (5, start[1:], start),
    ]
    by_id = {r["id"]: r for r in format_preferences(spark.createDataFrame(rows, f"id int, chosen {TURNS}, rejected {TURNS}")).collect()}
    prompt = "<|system|>\nBe brief.<|end|>\n<|user|>\nHi<|end|>\n"
    assert by_id[1]["prompt"] == prompt and by_id[1]["prompt_turns"] == 2
    assert texts(by_id[1]["chosen"]) == [("<|assistant|>\n", False), ("Hello!<|end|>\n", True)]
    assert texts(by_id[1]["rejected"]) == [("<|assistant|>\n", False), ("What?<|end|>\n", True), ("<|user|>\nOh<|end|>\n", False)]
    assert (by_id[2]["prompt"], by_id[2]["chosen"], by_id[2]["rejected"]) == (prompt, [], [])
    assert texts(by_id[3]["rejected"]) == [("<|user|>\n<|end|>\n", False)]
    assert (by_id[4]["prompt"], by_id[4]["chosen"]) == ("", []) and len(by_id[4]["rejected"]) == 1
    assert by_id[5]["prompt_turns"] == 0 and len(by_id[5]["rejected"]) == 2


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, None, None), (1, 0, "user", "a"), (2, 0, "user", "z")]
    got = {r["conv_id"]: [t["text"] for t in r["turns"]] for r in gather_turns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {1: ["a", None, "c"], 2: ["z"]}
