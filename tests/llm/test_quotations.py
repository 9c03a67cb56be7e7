"""Reply trees of made-up mails with known structure."""

from __future__ import annotations

from ledgerframe.llm.quotations import conversations, link_replies, passages

SCHEMA = "message_id string, sent long, text string, level int"


def test_passages_and_their_levels():
    text = "Yes.\n\nOn Monday Ann wrote:\n> Shall we\n> close the year?\n> > Which year?\n>> the old one\n>\n> Soon\n\nBest\nBo"
    assert passages(text) == [(0, "Yes."), (1, "Shall we\nclose the year?"), (2, "Which year?\nthe old one"), (1, "Soon"), (0, "Best\nBo")]
    assert passages(None) == passages("") == []


def test_replies_follow_what_they_quote(spark):
    mails = [
        ("a", 1, "Is the ledger closed?\n\nPlease tell me."),
        ("b", 2, "> is the ledger\n> CLOSED?\n\nNot yet."),
        ("c", 3, "> > Is the ledger closed?\n>\n> Not yet.\n\nWhen will it be?"),
        ("d", 4, "> Please tell me.\n\nI do not know."),
        ("e", 5, "> never written here\n\nA new matter"),
        ("f", 6, ">> A new matter\n\nonly the inner quote is left"),
        ("g", 0, "> A new matter\n\nquotes what comes later"),
        ("h", 7, None), (None, 8, "> Not yet.\nwithout an id"), ("i", None, "> Not yet.\nwithout a date"),
    ]
    found = conversations(spark.createDataFrame([(*m, 1) for m in mails], SCHEMA)).collect()
    assert len(found) == len(mails)
    tree = {r.message_id: (r.conversation_id, r.depth, r.reply_to) for r in found}
    assert tree == {"a": ("a", 0, None), "b": ("a", 1, "a"), "c": ("a", 2, "b"), "d": ("a", 1, "a"), "e": ("e", 0, None), "f": ("e", 1, "e"),
                    "g": ("g", 0, None), "h": ("h", 0, None), None: (None, 0, None), "i": ("i", 0, None)}
    assert not any(">" in r.text for r in found)
    assert [r.message_id for r in found if r.conversation_id == "a"] == ["a", "b", "d", "c"]


def test_a_long_thread_and_an_empty_table(spark):
    mails = [(f"{i:03}", i, f"> message {i - 1}\nmessage {i}", 1) for i in range(100)]
    found = conversations(spark.createDataFrame(mails, SCHEMA)).collect()
    assert [(r.message_id, r.depth, r.conversation_id) for r in found] == [(f"{i:03}", i, "000") for i in range(100)]
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_ids_cannot_answer_themselves(spark):
    mails = [("a", 1, "first", 1), ("b", 2, "> first\n\nsecond", 1), ("a", 3, "> second\n\nthird", 1), ("b", 2, "> first\n\nsecond", 1)]
    found = conversations(spark.createDataFrame(mails, SCHEMA)).collect()
    assert sorted((r.message_id, r.sent, r.conversation_id, r.depth) for r in found) == [("a", 1, "a", 0), ("a", 3, "a", 0), ("b", 2, "a", 1), ("b", 2, "a", 1)]


def test_threads_that_share_a_message_stay_apart(spark):
    mails = [
        ("a1", 1, "Hello all\n\nShall we close the year?", 1), ("a2", 2, "> Shall we close the year?\n\nYes, please.", 1),
        ("b1", 3, "Hello all\n\nShall we pay the rent?", 1), ("b2", 4, "> Shall we pay the rent?\n\nYes, please.", 1),
        ("b3", 5, "> Yes, please.\n\nDone.", 1), ("c1", 6, "Hello all\n\nThe office is closed.", 1),
        ("a3", 7, "> Hello all\n>\n> Shall we close the year?\n\nIt is closed.", 1),
    ]
    found = conversations(spark.createDataFrame(mails, SCHEMA)).collect()
    assert {r.message_id: r.reply_to for r in found} == {"a1": None, "a2": "a1", "b1": None, "b2": "b1", "b3": "b2", "c1": None, "a3": "a1"}


def test_the_latest_holder_is_found_across_spans_of_time(spark):
    mails = [(f"{i:04}", i, "> Thanks\n\nThanks" if i % 3 else "Thanks", 1) for i in range(1000)]
    found = link_replies(spark.createDataFrame(mails, SCHEMA)).collect()
    assert all(r.reply_to == (f"{r.sent - 1:04}" if r.sent % 3 else None) for r in found)


def test_trimmed_quotations_find_their_original(spark):
    text = "Hi Bo,\nthe books are closed. The rent for May\nis still open. Who pays it?\nThe bank asks too."
    mails = [
        ("a", 1, text, 1), ("other", 2, "Hi Bo,\nlunch today?", 1),
        ("sentence", 3, "> The rent for May is still open.\n\nI know.", 1),
        ("lines", 4, "> is still open. Who pays it?\n> The bank asks too.\n\nI do.", 1),
        ("greeting", 5, "> Hi Bo,\n> this mail is not in the table.\n\nNor is its answer.", 1),
    ]
    found = link_replies(spark.createDataFrame(mails, SCHEMA)).collect()
    assert {r.message_id: r.reply_to for r in found} == {"a": None, "other": None, "sentence": "a", "lines": "a", "greeting": None}
