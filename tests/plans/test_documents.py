"""Tests for profiles and corpus files. All names and texts are synthetic, and some are deliberately malformed."""

from rosterspan.plans.documents import corpus, profiles
from tests.builders import to_multiset, frame

PEOPLE_SCHEMA = "person_id string, profile string"
MALFORMED_RESULT = (False, None, None, None, None)


def write_files(root, contents_by_path: dict[str, str]) -> str:
    for path, text in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def test_parse_profiles_requires_single_valid_json_object_and_nulls_mistyped_fields(
    spark,
):
    cases = {
        ' {\n"first_name": " A\\u00e9\\"", "last_name": "", "likes_cuisine": false, "displays": -3}\r\n': (
            (True, ' Aé"', "", False, -3)
        ),
        '{"first_name": 5, "last_name": ["x"], "likes_cuisine": "true", "displays": "2"}': (
            True,
            *[None] * 4,
        ),
        '{"First_Name": "x", "likes_cuisine": 1, "displays": 2.0, "inner": {"last_name": "y"}}': (
            True,
            *[None] * 4,
        ),
        '{"displays": 2147483648, "first_name": "kept"}': (
            True,
            "kept",
            None,
            None,
            None,
        ),
        "{}": (True, *[None] * 4),
        '{"first_name": "cut", "last': MALFORMED_RESULT,
        '{"first_name": "x"} trailing': MALFORMED_RESULT,
        '{"first_name": "x"}}': MALFORMED_RESULT,
        '{"first_name": "x"}, "other": {}': MALFORMED_RESULT,
        '{"first_name": "x"}, {}': MALFORMED_RESULT,
        '{"first_name": "x"}{}': MALFORMED_RESULT,
        "{'first_name': 'x'}": MALFORMED_RESULT,
        '{"displays": NaN}': MALFORMED_RESULT,
        '[{"first_name": "x"}]': MALFORMED_RESULT,
        "null": MALFORMED_RESULT,
        " ": MALFORMED_RESULT,
        None: MALFORMED_RESULT,
    }
    parsed_df = profiles.parse_profiles(frame(spark, zip(cases, cases), PEOPLE_SCHEMA))
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_scan_folder_tolerates_malformed_profile(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "profile-007.json": '{\n "displays": 2\n}',
            "more/profile-a%2Fb.json": '{"displ',
        },
    )
    assert to_multiset(profiles.scan_folder(spark, root)) == to_multiset(
        [("007", True, None, None, None, 2), ("a/b", *MALFORMED_RESULT)]
    )


def test_render_messages_requires_full_name_and_display_count(spark):
    people = [
        ("1", '{"first_name": "A", "last_name": "B", "displays": 2147483647}'),
        ("2", '{"first_name": "A"}'),
    ]
    assert to_multiset(
        profiles.render_messages(
            profiles.parse_profiles(frame(spark, people, PEOPLE_SCHEMA))
        )
    ) == to_multiset(
        [
            (
                "1",
                "A B doesn't like Chinese food and uses 2147483648 displays for coding.",
            ),
            ("2", None),
        ]
    )


def test_grade_answers_accepts_only_string_answers_from_valid_respondents(spark):
    people = [
        (
            "1",
            '{"question": "q", "expected": "true", "answers": ["true", true, null, "True"]}',
        ),
        ("2", '{"question": "q", "expected": true, "answers": ["true"]}'),
        ("3", '{"question": "q", "expected": "true", "answers": "[\\"true\\"]"}'),
    ]
    graded_rows = profiles.grade_answers(frame(spark, people, PEOPLE_SCHEMA)).collect()
    assert [
        (row.person_id, row.attempt, row.answer, row.verdict.split()[-1])
        for row in graded_rows
    ] == [
        ("1", 1, "true", "correct"),
        ("1", 2, None, "incorrect"),
        ("1", 3, None, "incorrect"),
        ("1", 4, "True", "incorrect"),
    ]


def test_duplicate_json_key_in_answer_does_not_drop_answers(spark):
    profile = '{"question": "q", "expected": "b", "answers": ["a", {"k": 1, "k": 2}, "b", ["~"], "~\\"b"]}'
    graded_df = profiles.grade_answers(frame(spark, [("1", profile)], PEOPLE_SCHEMA))
    assert [(row.answer, row.verdict.split()[-1]) for row in graded_df.collect()] == [
        ("a", "incorrect"),
        (None, "incorrect"),
        ("b", "correct"),
        (None, "incorrect"),
        ('~"b', "incorrect"),
    ]


def test_scan_tree_includes_empty_files_and_special_filenames(spark, tmp_path):
    contents_by_path = {
        "c/t/10/a": "1",
        "c/t/10/_b": "2",
        "c/t/10/.c": "3",
        "_old/t/10/d.gz": "4",
        ".c/t/10/*[e]": "",
    }
    files_df = corpus.scan_tree(spark, write_files(tmp_path, contents_by_path))
    assert to_multiset(files_df.select("path", "text", "bytes")) == to_multiset(
        (path, text, len(text)) for path, text in contents_by_path.items()
    )


def test_scan_tree_derives_labels_from_last_two_directories_and_preserves_text(
    spark, tmp_path
):
    text = "﻿ a\r\n\tb\x0c\xa0\n"
    root = write_files(
        tmp_path / "my corpus",
        {"old/alpha/10/x": text, "new/alpha/50/β %20/20/y.txt.txt": "é"},
    )
    assert to_multiset(corpus.scan_tree(spark, f"{root}/")) == to_multiset(
        [
            ("old/alpha/10/x", "old", "alpha", 10, text, len(text.encode())),
            ("new/alpha/50/β %20/20/y.txt.txt", "new/alpha/50", "β %20", 20, "é", 2),
        ]
    )


def test_diff_compares_collections_by_exact_content(spark):
    old_df = frame(
        spark,
        [(5, "same"), (6, "same"), (7, "Gone"), (8, None)],
        "doc_id long, text string",
    )
    new_df = frame(
        spark, [(1, "same"), (2, "gone"), (3, "")], "doc_id long, text string"
    )
    expected = [
        (1, "kept", 2, 1),
        (7, "removed", 1, 0),
        (2, "added", 0, 1),
        (3, "added", 0, 1),
    ]
    assert to_multiset(corpus.diff(old_df, new_df)) == to_multiset(expected)
