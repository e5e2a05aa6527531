"""Small hand-made logs with the awkward cases spelled out, and the expected
moderation result of each message in every timing and lift mode."""

from mutegate.sources.tables import BLOCK_UPDATES, MESSAGES, WORD_UPDATES

BLOCK_ROWS = [
    (1, "user1", "user1", ["user2"]),
    (2, "user2", "user2", []),
    (3, "user3", "user3", ["USER1", "user1", None]),
    (4, "user5", "user5", None),
    (20, "user1", "renamed", ["user4", "user2", "User2"]),
]

WORD_ROWS = [
    (5, "Kafka", True),
    (6, "данных", True),
    (7, "topic", True),
    (8, "Java", False),
    (21, "данных", False),
    (22, "kafka", False),
    (23, "Go", True),
]

MESSAGE_ROWS = [
    (10, "user1", "user2", "user1", "Kafka rocks", False),
    (11, "user2", "user1", "user2", "KAFKA и ДАННЫХ", False),
    (12, "user3", "user1", "user3", "hi", False),
    (13, "user4", "user1", "user4", "Kafka, (topic) topic Java", True),
    (14, "user1", "user4", "user1", "Go Kafka", False),
    (15, "user5", "user1", "user5", " a  Kafka  ", False),
    (16, "USER1", "user2", "user1", "Go", False),
    (17, None, "user2", "user1", "x\nKafka", False),
    (18, "user3", "user2", "user3", "ok", False),
    (30, "user1", "user4", "user1", "late", False),
    (31, "user2", "user3", "user2", "kafka данных Go", False),
    (32, "user2", "user3", "user2", "", False),
]

# Delivered content per mode; None means blocked (content left unchanged).
EXPECTED = {
    # seq: (as_of, as_of + lift, snapshot, snapshot + lift)
    10: (None, None, None, None),
    11: ("*** и ***", "*** и ***", "*** и ***", "*** и ДАННЫХ"),
    12: (None, None, None, None),
    13: ("Kafka, (topic) *** Java",) * 4,
    14: ("Go ***", "Go ***", None, None),
    15: (" a  ***",) * 4,
    16: ("Go", "Go", "***", "***"),
    17: ("x\nKafka",) * 4,
    18: ("ok",) * 4,
    30: (None, None, None, None),
    31: ("*** *** ***", "*** данных ***", "*** *** ***", "*** данных ***"),
    32: ("",) * 4,
}

MODES = [("as_of", False), ("as_of", True), ("snapshot", False), ("snapshot", True)]


def frames(spark):
    msgs = spark.createDataFrame([(*r, None) for r in MESSAGE_ROWS], MESSAGES)
    blocks = spark.createDataFrame([(*r, None) for r in BLOCK_ROWS], BLOCK_UPDATES)
    words = spark.createDataFrame([(*r, None) for r in WORD_ROWS], WORD_UPDATES)
    return msgs, blocks, words
