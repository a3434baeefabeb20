"""Test tables sampled from edge-case values. All data, including malformed text, is synthetic."""

import json
from random import Random

from tests.support import at

VALID_DURATIONS = [
    "PT",
    "PT5M",
    "PT10M",
    "PT15M",
    "PT29M",
    "PT30M",
    "PT1H",
    "PT1H1M",
    "PT90S",
]
EDGE_CASE_DURATIONS = [
    *(
        "PT24H",
        "P1DT2H",
        "P2W",
        "P25M",
        "P1YT5M",
        "-PT15M",
        "-PT0M",
        "+PT1,5H",
        "PT5M\n",
    ),
    *(
        "P0000-00-01T02:10:00",
        "P00010000T009900",
        "PT2147483647M",
        "PT2147483648M",
        "P0.5D",
    ),
    *(
        None,
        "",
        " \t",
        "P",
        "PT20",
        "pt20m",
        " PT5M",
        "PT5M\r",
        "PT3０M",
        "PT" + "9" * 21 + "M",
    ),
    *(
        "20 mins",
        "1 hr 5 Min",
        "1h5m",
        "2 HOURS",
        "1:15",
        "1:75",
        "20-25 mins",
        "12345m",
        "p1m",
    ),
]
FOODS = [
    "beef",
    "BEEF stock",
    "Beefsteak",
    "onion",
    "egg",
    "eggplant",
    "milk",
    "bœuf",
    "veal chop",
]
AMOUNTS = [
    "",
    " ",
    "2 ",
    "1½ lb ",
    "1 ¼ ",
    "¾",
    "1 1/2 ",
    "1/0 ",
    "2-3 ",
    "0,5 ",
    "1.5g ",
    "07.",
]
REMARKS = [
    "",
    "",
    "",
    "\r",
    " (soft)",
    " (a (b)",
    ") (",
    ", 2%",
    ":",
    ": \t",
    "s",
    "́",
    " 😋",
]
YIELDS = [
    *(None, "", "Serves 4", "4-6", "NaN"),
    *("0", "4", "20", "021", " 24 ", "2.5e1", "101", "1e999"),
]
DATES = [
    None,
    "2023-02-28",
    "2023-02-29",
    "2024-02-29",
    "2022-03-01",
    "0001-01-01",
    "2020-1-1",
    "",
]
NAMES = [
    None,
    "",
    " ",
    "Stew",
    "stew",
    " Stew",
    'The "big", pot',
    "Éclair",
    "😋",
    "ﬁg tart",
]
SITES = [None, "", "a.example", "a.example", "a.example", "A.example"]
BROKEN_LINES = [
    *(
        "",
        " \t",
        "{}",
        "null",
        "12",
        '"text"',
        "[]",
        '[{"name": "x"}]',
        "{'name': 'x'}",
        "stop",
    ),
    *(
        '{"name": "cut',
        '{"name": "x"} tail',
        '{"name": "x"}{"name": "y"}',
        '{"name": "\\q"}',
    ),
    ' {"Name": "x", "cooktime": "PT5M", "ingredients": "beef", "a.b": 1, "": 2}\r',
    '{"ingredients": ["beef"], "cookTime": 20, "recipeCategory": true, "n": 1, "n": "2"}',
]
TERMS = [
    (1, "meat", None),
    (2, "Beef", 1),
    (3, "beef stock", 4),
    (4, None, 2),
    (5, "egg", 5),
    (6, "eggplant", 99),
    (7, "onion", 8),
    (8, "milk", 9),
    (9, "", 7),
    (10, "beef", 7),
    (11, "veal ", 1),
    (12, "BŒUF", 2),
    (13, "2%", None),
    (14, "f\n2", None),
    (-15, "b.ef", None),
]
CONFIG_TERMS = [
    "beef",
    "BEEF",
    "",
    " beef",
    "a\nb",
    "%",
    "\\",
    'a "pie"',
    "Œ",
    12,
    None,
    ["egg"],
]
BAD_CONFIGS = [
    None,
    "",
    "{}",
    "[]",
    '{"filter_ingredients": "eg',
    '{"filter_ingredients": ""} x',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    configs = [
        json.dumps({"filter_ingredients": term}) for term in CONFIG_TERMS
    ] + BAD_CONFIGS
    return {
        "recipes": [
            {"recipe_id": i, **_generate_page(rng)}
            for i in rng.sample(range(-99, 900), 500)
        ],
        "recipe_updates": _generate_updates(rng),
        "recipe_jsonl": _generate_lines(rng),
        "filter_configs": [(i, f"{i}.json", text) for i, text in enumerate(configs)],
        "ingredient_terms": TERMS,
    }


def _generate_page(rng: Random, urls: int = 300) -> dict:
    choice = rng.choice
    lines = [
        choice(AMOUNTS) + choice(FOODS) + choice(REMARKS)
        for _ in range(rng.randint(1, 6))
    ]
    text = "\n".join(lines)
    return {
        "site": choice(SITES),
        "name": choice(NAMES),
        "ingredients": choice([None, "", " \n", f"\n{text}\n", *[text] * 12]),
        "url": choice([None, "", "hot", "hot", *[f"u{rng.randrange(urls)}"] * 4]),
        "image": choice([None, "", "none.png", "u1", *[f"i{rng.randrange(400)}"] * 4]),
        "cooktime": choice(choice([VALID_DURATIONS, EDGE_CASE_DURATIONS])),
        "preptime": choice(
            choice([VALID_DURATIONS, VALID_DURATIONS, EDGE_CASE_DURATIONS])
        ),
        "recipeyield": choice(YIELDS),
        "datepublished": choice(DATES),
        "description": choice([None, "", "long " * 20 + "a", "long " * 20 + "b"]),
    }


def _generate_updates(rng: Random) -> list[dict]:
    """Generate updates on a coarse time grid to get ties and exact 30-minute and one-week gaps."""
    choice, updates = rng.choice, []
    for update_id in range(500):
        fetched_at = at(
            days=choice([0, 0, 1, 7, 8, 15]),
            minutes=choice([-30, 0, 30, 60, 120]),
            seconds=choice([0, 0, 0, 0, -1e-6, 1e-6, 10, 20, 30]),
        )
        delay = at(seconds=choice([-0.5, 0, 60, 3600, 3600.000001, 9e5])) - at()
        updates.append(
            {
                "update_id": update_id,
                "fetched_at": choice([None, *[fetched_at] * 15]),
                "received_at": fetched_at + delay,
                "is_deleted": choice([None, True, False, False, False]),
                **_generate_page(rng, urls=80),
            }
        )
    updates += rng.choices(updates, k=60) + [updates[0]] * 40
    rng.shuffle(updates)
    return updates


def _generate_lines(rng: Random) -> list[tuple]:
    json_names = {
        "cooktime": "cookTime",
        "preptime": "prepTime",
        "recipeyield": "recipeYield",
    }
    texts = [
        json.dumps(
            {
                json_names.get(k, k): v
                for k, v in _generate_page(rng).items()
                if rng.random() < 0.95
            },
            ensure_ascii=rng.random() < 0.5,
        )
        for _ in range(200)
    ]
    texts += rng.choices(texts, k=40) + BROKEN_LINES * 2
    rng.shuffle(texts)
    landing_times = [
        at(days=3),
        at(seconds=-1),
        at(),
        at(hours=23),
        at(days=3),
        at(days=9),
    ]
    lines = [
        (i, f"f{i % 6}", i // 6 + 1, landing_times[i % 6], text)
        for i, text in enumerate(texts)
    ]
    return [
        *lines,
        (-1, "only-blank", 1, at(days=5), ""),
        (-2, "early", 1, at(days=-4), "stop"),
    ]
