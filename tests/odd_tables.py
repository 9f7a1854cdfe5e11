"""Small edge-case tables: nulls, duplicates, ties, boundary values, malformed text and broken pagination chains.

All data is synthetic, including the corrupted responses and roster lines. Values are sampled
from short lists with a fixed seed, so that keys and values collide frequently.
"""

import json
import random

from scoutline.schemas import FEATURE_FIELDS, FEATURES, SCORED_CLASSES, TEXT_FEATURES
from tests.support import timestamp_at, make_response

CHANNEL_IDS = [f"UC{i}" for i in range(24)] + ["uc1", "UC1 "]
TEXTS = [
    "",
    " padded ",
    "NA",
    "None",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "\t",
    "é😀",
]
TITLES = [
    None,
    "",
    "Ann",
    "ann",
    "Ann ",
    "Bo",
    "Cy",
    "Dee",
    "Éa",
    "～",
    "😀",
    *(f"Show {n}" for n in range(20)),
]
VALID_TIMESTAMPS = [
    "2020-02-29T10:00:00Z",
    "2021-03-04T05:06:07.12345Z",
    "2025-11-30T23:59:59.999999Z",
    "2027-01-01T00:00:01Z",
]
INVALID_TIMESTAMPS = ["2021-02-30T08:00:00Z", "31/07/2018", "2019", ""]
COUNTS = [
    0,
    1,
    2,
    99,
    999,
    1150,
    1250,
    9_999,
    10_000,
    99_999,
    100_000,
    999_999,
    1_000_000,
    3_000_000_000,
]
RULE_THRESHOLDS = [
    0.0,
    0.01,
    0.02,
    0.025,
    0.03,
    0.04,
    0.05,
    0.15,
    0.25,
    0.3,
    0.4,
    0.6,
    0.7,
    1.0,
    2.0,
]
CATEGORIES = {
    "country": ["US", "NA", "de", "unknown"],
    "niche": ["health", "finance", "Health"],
    "size_band": ["nano", "micro", "mid", "mega"],
    "er_band": ["0", "low", "medium", "high"],
}
EDGE_CASE_CATEGORIES = [None, "", "nan", "NaN", "None", "Unknown", "～", "😀"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    return {
        "roster_lines": _generate_roster_lines(rng),
        "api_responses": _with_duplicates(rng, _generate_responses(rng)),
        "channels": _generate_channels(rng),
        "videos": _with_duplicates(rng, _generate_videos(rng)),
        "creator_catalog": catalog,
        "score_log": _with_duplicates(rng, _generate_score_log(rng)),
        "campaigns": _generate_campaigns(rng),
        "comparisons": [
            {
                "comparison_id": i,
                "titles": _maybe_null(
                    rng, rng.choices([*TITLES, "Nobody"], k=rng.randrange(6))
                ),
            }
            for i in range(40)
        ],
        "registrations": _with_duplicates(rng, _generate_registrations(rng)),
        "model_codes": [
            {"feature": feature, "category": category, "code": code}
            for feature, categories in CATEGORIES.items()
            for code, category in enumerate(sorted(categories[1:]))
        ],
        "model_nodes": _generate_model_nodes(rng, catalog),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.12 else value


def _drop_random_fields(rng, **fields):
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_roster_lines(rng):
    raw_counts = [
        "5000",
        "100000",
        "100001",
        " 7400.5 ",
        "1e4",
        "-3.7",
        "NaN",
        "Infinity",
        "1.2M",
        "5d",
        '"12,300"',
        "",
    ]
    values_by_column = {
        "channelid": [*CHANNEL_IDS, "", '""', '"UC2"', "UCunheard"],
        "title": [
            "Plain",
            '"With, comma"',
            '"Say ""hi"""',
            '""""',
            " padded ",
            "",
            "é😀",
        ],
        "country": ["NA", "", "US"],
        "publishedat": VALID_TIMESTAMPS + INVALID_TIMESTAMPS,
        "subscribercount": raw_counts,
        "viewcount": raw_counts,
        "videocount": raw_counts,
        "note": ["x", '","'],
    }
    values_by_column["channel_id"] = values_by_column["channelid"]
    default_header = (
        "channelId,title,country,publishedAt,subscriberCount,viewCount,videoCount"
    )
    headers = {
        "a/Finance.csv": default_header,
        "a/physio.csv": " SUBSCRIBERCOUNT , Title ,note, CHANNEL_ID \r",
        "a/Physio.csv": "title,channelId",
        "B/vlogs.csv": default_header + "\r",
        "b/My.List.csv": default_header,
        "b/no_ids.csv": "title,country",
        "b/overlong.csv": default_header,
        "b/Money.csv.bak": default_header,
        "b/Money.CSV": default_header,
    }
    lines = [{"file_path": "c/headless.csv", "line_no": 2, "line": "UC1,Title"}]
    for path, header in headers.items():
        file_lines = [header]
        for _ in range(9):
            fields = [
                rng.choice(values_by_column[name.strip().lower()])
                for name in header.split(",")
            ]
            file_lines.append(
                ",".join(fields[: rng.choice([9, 9, 9, 9, 2, 0])])
                + rng.choice(["", "\r"])
            )
        if "overlong" in path:
            file_lines.append("UC1,a,b,c,1,2,3,")
        lines += [
            {"file_path": path, "line_no": line_no, "line": text}
            for line_no, text in enumerate(file_lines, 1)
        ]
    return lines


def _generate_responses(rng):
    def make_count():
        return (
            rng.choice(["x", "12.7", "", "-1", "7\n"])
            if rng.random() < 0.02
            else str(rng.choice(COUNTS))
        )

    def make_snippet(**extra_fields):
        title = rng.choice(TEXTS)
        description = rng.choice([*TEXTS, "😀" * 600])
        published_at = rng.choice(VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS)
        return _drop_random_fields(
            rng,
            title=title,
            description=description,
            publishedAt=published_at,
            **extra_fields,
        )

    def make_channel(index):
        thumbnails = {
            size: _drop_random_fields(rng, url=rng.choice(["", size]))
            for size in ("default", "medium", "high")
        }
        return _drop_random_fields(
            rng,
            snippet=make_snippet(
                customUrl="@c",
                country=rng.choice(["", "NA", "de"]),
                thumbnails=thumbnails,
            ),
            statistics=_drop_random_fields(
                rng,
                subscriberCount=make_count(),
                viewCount=make_count(),
                videoCount=make_count(),
                hiddenSubscriberCount=True,
            ),
            contentDetails={"relatedPlaylists": {"uploads": f"UU{index % 9}"}},
            brandingSettings={"channel": _drop_random_fields(rng, keywords="a b")},
        )

    def make_video():
        details = _drop_random_fields(
            rng,
            snippet=make_snippet(
                categoryId="27", tags=rng.choices(TEXTS, k=rng.choice([0, 2, 12]))
            ),
            statistics=_drop_random_fields(
                rng,
                viewCount=make_count(),
                likeCount=make_count(),
                commentCount=make_count(),
            ),
            contentDetails=_drop_random_fields(rng, duration="PT1M", definition="hd"),
        )
        return (
            details
            if rng.random() < 0.02
            else {"id": f"v{rng.randrange(45)}", **details}
        )

    def make_playlist_page():
        details = [
            _drop_random_fields(rng, videoId=f"v{rng.randrange(45)}")
            for _ in range(rng.choice([0, 14]))
        ]
        items = [{"contentDetails": entry} for entry in details]
        return {
            "items": items,
            **_drop_random_fields(
                rng, nextPageToken=rng.choice(["", "a", "b", "c", "d", "e", "lost"])
            ),
        }

    api_calls = []
    for i, channel_id in enumerate(CHANNEL_IDS):
        api_calls += [
            ("channels", channel_id, "", {"items": [make_channel(i), make_channel(0)]})
            for _ in range(i % 4)
        ]
        num_batches = 60 if i == 23 else i % 3
        for _ in range(num_batches):
            api_calls.append(
                (
                    "videos",
                    channel_id,
                    "",
                    {"items": [make_video() for _ in range(1 + i % 5)]},
                )
            )
        api_calls += [
            ("playlist_items", f"UU{i % 9}", token, make_playlist_page())
            for token in rng.sample(["", *"abcde"], 4)
        ]
        hits = [
            {"snippet": _drop_random_fields(rng, channelId=channel_id)},
            {"snippet": {"channelId": "UC0"}},
        ]
        api_calls.append(
            (
                "search",
                rng.choice(["", "ann", "Ann", "bo", "cy", "a@b", "UC3"]),
                "",
                {"items": hits},
            )
        )

    responses = []
    for i, (endpoint, key, token, payload) in enumerate(api_calls):
        body = json.dumps(payload)
        malformed_bodies = [
            None,
            "",
            "<html>",
            "null",
            "7",
            f"[{body}]",
            body[:-1],
            body[:-9],
            body + "x",
            body + body,
        ]
        error_or_empty_bodies = [
            '{"error": {"code": 403}}',
            '{"error": null}',
            "{}",
            '{"items": []}',
            '{"items": null}',
        ]
        if rng.random() < 0.2:
            body = rng.choice(malformed_bodies + error_or_empty_bodies)
        responses.append(make_response(i, endpoint, key, body, rng.randrange(3), token))
    return responses


def _generate_channels(rng):
    return [
        {
            "channel_id": channel_id,
            **{
                name: _maybe_null(rng, rng.choice(TEXTS))
                for name in ("title", "description", "custom_url", "keywords")
            },
            "subscriber_count": _maybe_null(rng, rng.choice(COUNTS)),
            "total_views": _maybe_null(rng, rng.choice(COUNTS)),
            "video_count": _maybe_null(rng, rng.choice(COUNTS)),
            "country": rng.choice([None, "Unknown", "NA", "US"]),
            "created_at": _maybe_null(
                rng,
                timestamp_at(rng.choice([-30_000.5, 1_463.5, 1_464, 1_464.5, 9_000])),
            ),
            "hidden_subscriber_count": _maybe_null(rng, False),
            "collected_at": rng.choice(
                [None, timestamp_at(0), timestamp_at(1), timestamp_at(2)]
            ),
            "niche": rng.choice([None, "", "health", "health", "Health"]),
        }
        for channel_id in [*CHANNEL_IDS[:10], "UCsilent", "UCsingle", "UCundated"]
    ]


def _generate_videos(rng):
    videos = [
        {
            "video_id": f"v{rng.randrange(60)}",
            "channel_id": rng.choice(["UC0"] * 8 + CHANNEL_IDS[:12] + ["", "UC1 "]),
            **{
                name: rng.choice(TEXTS)
                for name in ("title", "description", "duration", "definition")
            },
            "published_at": timestamp_at(rng.randrange(0, 900, 23) + 0.000_001),
            "category_id": rng.choice(["1", "01", "27", "27 ", "", "99"]),
            "tags": rng.choices([*TEXTS, None], k=rng.randrange(4)),
            **{
                name: rng.choice(COUNTS)
                for name in ("view_count", "like_count", "comment_count")
            },
            "collected_at": timestamp_at(rng.choice([0] * 30 + [719.9, 720])),
        }
        for _ in range(220)
    ]
    return [
        {name: _maybe_null(rng, value) for name, value in video.items()}
        for video in videos
    ] + [
        {},
        {
            "channel_id": "UCsingle",
            "video_id": "v",
            "view_count": 0,
            "like_count": 5,
            "published_at": timestamp_at(0),
        },
        {"channel_id": "UCundated", "video_id": "v"},
        {"channel_id": "UCundated", "video_id": "w"},
    ]


def _generate_catalog(rng):
    def sample_value(field):
        if field.name in TEXT_FEATURES:
            return rng.choice(
                EDGE_CASE_CATEGORIES if rng.random() < 0.1 else CATEGORIES[field.name]
            )
        if field.dataType.typeName() == "long":
            return _maybe_null(rng, rng.choice(COUNTS))
        return _maybe_null(
            rng, rng.choice(RULE_THRESHOLDS) * rng.choice([1, 1, 0.5 + rng.random()])
        )

    features = [
        {field.name: sample_value(field) for field in FEATURE_FIELDS}
        for _ in range(110)
    ]
    features += rng.choices(features, k=12) + [{}]
    channel_ids = [
        "UC9",
        "UC10",
        "UC11",
        *(f"UCc{i}" for i in range(len(features) - 3)),
    ]
    return [
        {
            "channel_id": channel_id,
            "title": rng.choice(TITLES),
            **values,
            "match_quality": rng.choice([None, 0, 1, 1, 1]),
            "roi_band": rng.choice([None, 0, 1, 1, 2]),
        }
        for channel_id, values in zip(channel_ids, features)
    ]


def _generate_score_log(rng):
    boundary_scores = [0.0, 0.1, 0.125, 0.3, 0.1 + 0.2, 0.5, 0.6, 0.7, 0.875, 1.0]
    runs = {
        "tied": (
            90,
            [None, 0, 1, 1],
            [None, 0, 1, 2],
            lambda: rng.choice(boundary_scores),
        ),
        "spread": (70, [0, 1], [0, 1, 2], rng.random),
        "flat": (9, [0, 1], [0, 1, 2], lambda: 0.5),
        "only matches": (8, [1], [0, 2], rng.random),
        "no matches": (8, [0], [1], rng.random),
        "unlabelled": (3, [None], [None], rng.random),
    }
    return [
        {
            "run_name": name,
            "channel_id": f"UCc{i}",
            "scored_at": timestamp_at(rng.randrange(2)),
            "match_quality": rng.choice(labels),
            "match_score": _maybe_null(rng, sample_score()),
            "roi_band": rng.choice(bands),
            "roi_probabilities": _maybe_null(
                rng, [sample_score(), sample_score(), sample_score()]
            ),
        }
        for name, (num_rows, labels, bands, sample_score) in runs.items()
        for i in rng.sample(range(140), num_rows)
    ]


def _generate_campaigns(rng):
    return [
        {
            "campaign_id": f"campaign {i}",
            "niche": rng.choice([None, "health ", *CATEGORIES["niche"] * 3]),
            "size_bands": _maybe_null(
                rng,
                rng.choices(
                    [*CATEGORIES["size_band"], "giant", None], k=rng.randrange(5)
                ),
            ),
            "min_er": rng.choice([None, 0.0, 2.0, 2.5, 3.0, 10.0]),
            "min_subs": rng.choice([None, 0, 1, 10_000, 1_000_000]),
            "top_n": rng.choice([None, 5, 5, 7, 50]),
        }
        for i in range(30)
    ]


def _generate_registrations(rng):
    handles = ["@", "@@ann", "ann", "@Ann", " @bo", "@bo", "cy", "@a@b", "@UC3"]
    inputs = [None, "", *handles, "UC", "UCunheard", *CHANNEL_IDS]
    return [
        {
            "request_id": request_id,
            "channel_input": channel_input,
            "niche": rng.choice(CATEGORIES["niche"]),
            "requested_at": timestamp_at(rng.randrange(2)),
        }
        for request_id, channel_input in enumerate(inputs * 2)
    ]


def _generate_model_nodes(rng, catalog):
    """Generate trees with one or more leaves, non-contiguous node numbers and thresholds equal to catalog values."""
    nodes = []

    def build_subtree(tree_key, node_no, num_leaves):
        node = {**tree_key, "node_no": node_no}
        nodes.append(node)
        if num_leaves == 1:
            node |= {
                "feature": "",
                "threshold": 0.0,
                "left_no": -1,
                "right_no": -1,
                "gain": 0.0,
            }
            node |= {
                "leaf_value": rng.randrange(-64, 64) / 64,
                "cover": rng.randrange(1, 200),
            }
            return node["cover"]
        feature = rng.choice(FEATURES[2:])
        left_leaves = rng.randrange(1, num_leaves)
        threshold = (
            rng.randrange(2)
            if feature in TEXT_FEATURES
            else rng.choice(catalog).get(feature) or 0
        )
        node |= {
            "feature": feature,
            "threshold": float(threshold),
            "gain": rng.random(),
            "leaf_value": 0.0,
        }
        node |= {"left_no": 2 * node_no + 2, "right_no": 2 * node_no + 1}
        node["cover"] = build_subtree(
            tree_key, node["left_no"], left_leaves
        ) + build_subtree(tree_key, node["right_no"], num_leaves - left_leaves)
        return node["cover"]

    for model, classes in SCORED_CLASSES.items():
        for class_no in classes:
            for tree_no, num_leaves in enumerate([8, 1, 2, 9, 7, 5], 1):
                build_subtree(
                    {"model": model, "class_no": class_no, "tree_no": tree_no},
                    0,
                    num_leaves,
                )
    rng.shuffle(nodes)
    return nodes
