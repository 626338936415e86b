"""A small synthetic dataset made up mostly of edge cases.

IDs vary in length, most values are nullable, timestamps tie or differ by a microsecond, and texts and files
are deliberately malformed.
"""

import json
import random

from buzzloom.schemas import METRICS
from tests.building import WORD_VECTORS, at, json_body

FOLDERS = (
    ["kilnworks"] * 4
    + ["hailstonedb"] * 4
    + ["#MossgateData", "#MossgateData", "Kilnworks", "_a b/c+d%2F,[é]"]
)

EDGE_CASE_TEXTS = [
    "",
    "  ",
    "void",
    "up down",
    "kiln kiln kiln",
    "Kiln İce fire",
    'a "quoted", comma\\ and\\"escape\\',
    "line\nbreak\r\nand\rreturn kiln\n",
    " padded kilnworks ",
    "#Kilnworks kilnworkshop kilnworks_2 ékilnworks",
    "x#hailstonedb",
    "# hailstonedb",
    "River,\nflow -- TABLES",
    "river flowtables 🚀 かきル",
    '\x00kilnworks\t""',
    "data fire " * 900 + "hail ice kilnworks",
]

EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    " [ ] ",
    "null",
    "[{}]",
    "[1]",
    "[null]",
    '["{}"]',
    '[{"id": "7"}, []]',
    '{"title": "Too many requests"}',
    '[{"id": "7", "edit_history_tweet_ids": ["7"]}] trailing',
    '[{"id": "7", "edit_history_tweet_ids": ["7"]}][]',
    '[{"id": "7", "edit_history_tweet_ids": ["7"]}, {"id": "8", "te',
    "[{'id': '7'}]",
    '[{"id": null, "edit_history_tweet_ids": ["7"]}, {"id": "8", "edit_history_tweet_ids": [null]}]',
    '[{"id": "9001", "edit_history_tweet_ids": ["9001"], "created_at": "2024", "text": "\\u00e9\\ud83d\\ude80\\/"}]',
    '[{"id": "9002", "edit_history_tweet_ids": ["9002"], "created_at": "2024-02-30T00:00:00Z", "public_metrics": {}}]',
    '[{"id": "9003", "edit_history_tweet_ids": ["9003"], "created_at": "2024-02-05T10:00:00", "public_metrics": null}]',
    '[{"id": "9004", "edit_history_tweet_ids": ["9004"], "created_at": "2024-02-05T10:00:00.5+02:00", "lang": null}]',
    '[{"mixed": [1, "a", {"b": [true]}], "grid": [[1, 2.5], []], "Text": 1, "huge": 99999999999999999999}]',
]

EDGE_CASE_RESPONSES = [
    None,
    "",
    "{'entity': 'a b', 'score': 0.5}",
    "{'entity': \"don't\", 'score': -0.25}, {'entity': 'x}, y', 'score': 5e-05}, {'entity': 'x}, y', 'score': nan}",
    "{'entity': 'back\\\\slash \\'q\\' \\n', 'score': +1}, {'entity': '', 'score': 1E3}",
    "{'entity': \"{'entity': 'inner', 'score': 1}\", 'score': 0.125}",
    "{'entity': 'two\nlines', 'score': 0.5}, {'entity': 'cut', 'sco",
    "{'entity': 'a', 'score': 0.5},{'entity': 'b', 'score': 0.5}",
    "{'entity': 'a', 'score': 0.5}{'entity': 'b', 'score': 0.5}",
    "{'entity': 'a', 'score': inf}, {'entity': 'b', 'score': 0.5}",
    ", {'entity': 'a', 'score': 0.5}",
    " {'entity': 'a', 'score': 0.5}",
    "{'entity': '" + "long \\' " * 5000 + "', 'score': 0.5}",
]

SEARCHES = [
    ("kilnworks", None, "95"),
    ("hailstonedb", "#hailstonedb OR hail data", None),
    ("#MossgateData", None, None),
    ("river-flow-tables", None, "9"),
    ("_a b/c+d%2F,[é]", 'OR "kiln fire" ice OR OR 42 !! OR "or"  かきル', None),
    (
        "everything",
        "kiln OR fire OR hail OR ice OR data OR up OR down OR quoted OR break",
        None,
    ),
    ("nothing", "", None),
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def time(self):
        jitter = self.choice(
            [0, 0, 0, 1e-6, 1, 2, 2 + 1e-6, 1800, 1800 + 1e-6, 3600, -1e-6]
        )
        day = self.choice([0, 0, 1, 2, 5, 6, 7, 13, 14, 15, 35, 36])
        return at(days=day, hours=self.choice([0, 0, 23]), seconds=jitter)

    def user(self):
        return self.maybe(
            str(self.choice([5, 5, 5, 9, 11, 100, 2**62, *range(20, 40)]))
        )

    def text(self):
        words = [*WORD_VECTORS, "Kilnworks", "#MossgateData", "DATA,", "unknown", "a"]
        random_text = " ".join(self.choices(words, k=self.randint(1, 9)))
        return self.maybe(
            self.choice(EDGE_CASE_TEXTS) if self.random() < 0.2 else random_text
        )

    def some(self, factory, max_size=3):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def post(self, post_id):
        def make_reference():
            ref_type = self.choice(
                ["replied_to", "replied_to", "quoted", "quoted", "retweeted", None]
            )
            return {
                "type": ref_type,
                "id": self.maybe(
                    str(max(1, post_id - self.choice([1, 1, 1, 2, 30, 0, -1])))
                ),
            }

        def make_hashtag():
            return {
                "tag": self.choice(
                    ["Data", "data", "É", "é", "", None, *"abcdefghijkl"]
                )
            }

        mentions = [
            {"id": str(post_id % 30)},
            None,
            {"id": str(post_id % 30)},
            {"id": None},
            {"id": "5"},
        ][: post_id % 6]
        edit_history = [
            str(post_id),
            None,
            str(max(1, post_id - self.choice([0, 0, 0, 1, 2, 3]))),
        ]
        return {
            "id": str(post_id),
            "author_id": self.user(),
            "conversation_id": self.maybe(str(self.choice([8, 8, 8, 99, post_id]))),
            "created_at": self.maybe(self.time()),
            "in_reply_to_user_id": self.user(),
            "lang": self.choice(["en"] * 6 + ["EN", "de", "", None]),
            "possibly_sensitive": self.choice([True, False, None]),
            "public_metrics": self.maybe(
                {name: self.choice([0, 0, 1, 7, 2**40, None]) for name in METRICS}
            ),
            "reply_settings": self.maybe("everyone"),
            "text": self.text(),
            "edit_history_tweet_ids": self.choice(
                [edit_history] * 12 + [None, [], [None], ["2"]]
            ),
            "referenced_tweets": self.some(make_reference, 2),
            "geo": self.maybe(
                {"place_id": self.choice(["0a", "0b", "0c", "ff", None])}, 0.4
            ),
            "entities": self.maybe(
                {"hashtags": self.some(make_hashtag, 6), "mentions": mentions}
            ),
        }

    def account(self, user_id):
        return {
            "id": user_id,
            "username": self.choice(["ada", "ada", "Ada", None]),
            "name": "A",
            "location": self.choice([None, None, None, "", " x "]),
            "verified": self.maybe(False),
            "created_at": self.maybe(self.time()),
            "public_metrics": self.maybe(
                {"followers_count": self.choice([0, 3, 10, None])}
            ),
        }

    def place(self, place_id):
        country_code = self.choice(["XA", "xa", None])
        name = self.choice(['Port "A"', "Hill", None])
        return {
            "id": place_id,
            "full_name": name,
            "country_code": country_code,
            "place_type": "city",
        }


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    landing_keys = {
        (rng.randint(1, 250), rng.choice(FOLDERS), rng.time()): None for _ in range(600)
    }
    raw_posts = [
        {**rng.post(post_id), "query_name": name, "landed_at": time}
        for post_id, name, time in landing_keys
    ]
    snapshot_queries = [*FOLDERS[3:5], "unpolled"]
    snapshot_keys = {
        (rng.randint(230, 270), rng.choice(snapshot_queries), rng.time().date()): None
        for _ in range(200)
    }
    snapshots = [
        {**rng.post(post_id), "query_name": name, "snapshot_date": day}
        for post_id, name, day in snapshot_keys
    ]
    labels = {
        "general": ["b", "a", "B"],
        "kilnworks": ["praise", "complaint"],
        "other": ["only"],
    }
    examples = [
        (
            i - 20,
            name,
            rng.text(),
            rng.maybe(rng.choice(labels[name])),
            rng.maybe(rng.time()),
        )
        for i, name in enumerate(rng.choices(list(labels), k=150))
    ]
    return {
        "raw_posts": raw_posts + raw_posts[::9],
        "snapshot_posts": snapshots + snapshots[::9],
        "landed_includes": [_random_page(rng, i) for i in range(300)],
        "landed_files": [
            (i, rng.choice(FOLDERS), rng.time(), body)
            for i, body in enumerate(
                [
                    *EDGE_CASE_BODIES,
                    *EDGE_CASE_BODIES,
                    *(_random_body(rng) for _ in range(40)),
                ]
            )
        ],
        "feed_posts": [
            {
                **rng.post(post_id),
                "indexed_at": at(minutes=post_id // 4 + rng.choice([0, 0, 0, 90])),
            }
            for post_id in range(1, 900)
        ],
        "feed_users": [
            rng.account(str(user_id)) for user_id in (5, 9, 100, *range(20, 30))
        ],
        "feed_places": [rng.place(place_id) for place_id in ("0a", "0b", "0c")],
        "search_queries": SEARCHES,
        "poll_runs": [
            (rng.randrange(10**9), name, at(minutes=minutes))
            for name in (*(search[0] for search in SEARCHES), "unknown")
            for minutes in (-5000, 100, 100, 100.01, 130, 200, 9000)[
                rng.randint(0, 1) : rng.randint(6, 7)
            ]
        ],
        "labelled_posts": [
            *examples,
            (900, "general", "!", "wordless", None),
            (901, "hailstone", "?", "late", at(days=40)),
        ],
        "extractor_calls": [
            (i, str(i // 2), text) for i, text in enumerate(EDGE_CASE_RESPONSES)
        ],
        "word_vectors": list(WORD_VECTORS.items()),
        "deletion_notices": [
            (i, rng.maybe(str(rng.randint(3, 300))), rng.maybe(rng.time()), rng.time())
            for i in range(40)
        ],
        "stored_predictions": [
            _stored(rng, i, row) for i, row in enumerate(rng.choices(raw_posts, k=400))
        ],
        "stored_keywords": [
            _stored(rng, i, row) for i, row in enumerate(rng.choices(raw_posts, k=900))
        ],
    }


def _stored(rng: _RandomDataGenerator, row_id: int, raw_post: dict) -> dict:
    """Build a stored prediction or keyword row for a raw post, simulating output from a faulty deployment."""
    pk_id = min(
        filter(None, raw_post["edit_history_tweet_ids"] or []),
        key=int,
        default=raw_post["id"],
    )
    return {
        "row_id": row_id,
        "pk_id": pk_id,
        "id": raw_post["id"],
        "twitter_query": rng.maybe(raw_post["query_name"].removesuffix("db")),
        **(raw_post["public_metrics"] or {}),
        "class_general_label": rng.choice(["a", "B", None, f"rare {row_id}"]),
        "class_openai": rng.maybe(rng.choice(["é", "z", "Z"]), 0.4),
        "entity": rng.maybe(rng.choice([*WORD_VECTORS, "", "É"])),
    }


def _random_page(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "page_id": index * 7919 % 1000,
        "query_name": rng.choice(FOLDERS),
        "landed_at": rng.time(),
        "users": rng.some(lambda: rng.account(rng.user()), 9),
        "places": rng.some(lambda: rng.place(rng.choice(["0a", "0b", "0c", None]))),
    }


def _random_body(rng: _RandomDataGenerator) -> str:
    posts = json.loads(
        json_body(*(rng.post(post_id) for post_id in rng.sample(range(1, 120), 8)))
    )
    posts[0].pop("id")
    posts[1]["created_at"] = rng.choice(["unknown", 1707091200, None])
    invalid_count = rng.choice(["n/a", "12", 1.5, 1.0, True, [1], None])
    posts[2]["public_metrics"] = {"like_count": invalid_count, "reply_count": -3}
    posts[3][rng.choice(["source", "withheld"])] = rng.choice(
        [True, 1, 0.5, {"codes": ["XA"]}]
    )
    posts[4]["public_metrics"] = {
        "like_count": 1,
        "bookmark_count": rng.choice([1, "n/a"]),
    }
    return json.dumps(posts, ensure_ascii=rng.random() < 0.5)
