"""Replies to passages that several messages wrote; all messages are made up for these tests."""

from __future__ import annotations

from shoplens.llm.quoted_replies import conversations


def test_replies_find_the_right_writer(spark):
    rows = [(1, 1, "Is the shop open?"), (2, 2, "Where is my parcel?"), (3, 3, "> Is the shop open?\n\nThanks"),
            (4, 4, "> Where is my parcel?\n\nThanks"), (5, 5, "> > Is the shop open?\n> Thanks\n\nWelcome"),
            (6, 6, "> > Where is my parcel?\n> Thanks\n\nSure"), (7, 7, "Is the shop open?"), (8, 8, "> Is the shop open?\n\nYes")]
    found = {r.message_id: (r.conversation, r.parent) for r in conversations(
        spark.createDataFrame(rows, "message_id bigint, sent bigint, text string")).collect()}
    assert found == {1: (1, None), 2: (2, None), 3: (1, 1), 4: (2, 2), 5: (1, 3), 6: (2, 4), 7: (7, None), 8: (7, 7)}


def test_a_passage_of_very_many_messages(spark):
    """Every reply goes to the question right before it, also across parts of the sorted rows."""
    rows = [(i, i, "> Hello?\n\nYes" if i % 2 else "Hello?") for i in range(4000)]
    found = conversations(spark.createDataFrame(rows, "message_id bigint, sent bigint, text string")).where("parent IS NOT NULL").collect()
    assert len(found) == 2000 and all(r.parent == r.message_id - 1 for r in found)
