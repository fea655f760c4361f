"""The fifteen questions on tiny relational datasets. All names in them are made up for the tests."""

from datetime import date

import pytest

from tallyhouse.labels import CANCELLED, COMPLETED
from tallyhouse.plans.loads.datasets import load_dataset
from tallyhouse.plans.questions import combine_answers
from tallyhouse.plans.registry import DATASETS
from tallyhouse.sources.schemas import clinic, shop, video
from tests.support import collect_sorted_rows, collect_sorted_values

ROWS_BY_TABLE = {
    shop.MEMBERS: (
        "member_id int, member_name string, grade_id int, joined_date date",
        [
            (1, "Kim", 1, date(2020, 1, 1)),
            (2, "Kim", 1, date(2020, 1, 2)),
            (3, "Lee", 2, date(2019, 1, 1)),
        ],
    ),
    shop.ORDERS: (
        "order_id int, member_id int, store_id int, total_amount int",
        [(1, 1, 1, 10), (2, 2, 1, 30), (3, 2, 2, 30), (4, 3, 2, 10)],
    ),
    shop.STORES: ("store_id int", [1, 2, 3]),
    shop.CATEGORIES: ("category_id int", [1, 2, 3]),
    shop.PRODUCTS: (
        "product_id int, category_id int",
        [(1, 1), (2, 1), (3, 2), (4, 3)],
    ),
    shop.REVIEWS: (
        "review_id int, product_id int, rating int",
        [(1, 1, 5), (2, 1, 5), (3, 2, 2), (4, 3, 4), (5, 4, 3)],
    ),
    shop.ORDER_ITEMS: ("item_id int, product_id int", [(1, 1), (2, 3), (3, None)]),
    video.USERS: ("user_id int", [1, 2, 3]),
    video.CONTENTS: ("content_id int", [1, 2, 3]),
    video.GENRES: ("genre_id int", [1, 2, 3]),
    video.ACTORS: ("actor_id int", [1, 2, 3]),
    video.CONTENT_GENRES: (
        "id int, content_id int, genre_id int",
        [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 2, 2)],
    ),
    video.CONTENT_ACTORS: (
        "id int, content_id int, actor_id int",
        [(1, 1, 2), (2, 1, 2), (3, 2, 3)],
    ),
    video.RATINGS: ("rating_id int, content_id int, score int", [(1, 1, 5), (2, 2, 1)]),
    video.WATCH_HISTORY: (
        "watch_id int, user_id int, content_id int, watch_minutes int",
        [(1, 1, 1, 20), (2, 1, 1, 20), (3, 2, 2, 30)],
    ),
    clinic.PATIENTS: ("patient_id int", [1, 2, 3]),
    clinic.DEPARTMENTS: ("dept_id int", [1, 2, 3]),
    clinic.MEDICATIONS: ("medication_id int", [1, 2]),
    clinic.DOCTORS: ("doctor_id int, dept_id int", [(1, 1), (2, 1), (3, 2), (4, 3)]),
    clinic.APPOINTMENTS: (
        "appointment_id int, patient_id int, doctor_id int, status string",
        [
            (1, 1, 1, COMPLETED),
            (2, 1, 2, COMPLETED),
            (3, 2, 3, COMPLETED),
            (4, 3, 3, CANCELLED),
        ],
    ),
    clinic.BILLINGS: (
        "appointment_id int, total_cost int",
        [(1, 10), (2, 20), (3, 90)],
    ),
    clinic.PRESCRIPTIONS: (
        "prescription_id int, medication_id int, days int",
        [(1, 1, 30), (2, 2, 1), (3, 2, 1)],
    ),
}


@pytest.mark.parametrize(
    ("dataset", "question", "ids"),
    [
        ("shop", "big_order_members", [2]),
        ("shop", "strong_stores", [1, 2]),
        ("shop", "best_rated_category", [1, 2]),
        ("shop", "unsold_products", [2, 4]),
        ("shop", "early_joiners", [1]),
        ("video", "well_rated_titles", [1]),
        ("video", "heavy_viewers", [1]),
        ("video", "well_rated_genres", [1]),
        ("video", "unwatched_titles", [3]),
        ("video", "top_title_cast", [2]),
        ("clinic", "costly_patients", [2]),
        ("clinic", "busy_departments", [1]),
        ("clinic", "top_medication", [2]),
        ("clinic", "unbooked_doctors", [4]),
        ("clinic", "costly_visits", [2]),
    ],
)
def test_query_returns_expected_ids(frame, dataset, question, ids):
    def read(table):
        ddl, rows = ROWS_BY_TABLE[table]
        return table.coerce(frame(ddl, *rows))

    result = DATASETS[dataset].questions[question](read)
    assert collect_sorted_values(result, result.columns[0]) == ids


@pytest.mark.parametrize(
    ("dataset", "ids"), [("video", [1, 1, 1, 3, 2]), ("clinic", [2, 1, 2, 4, 2])]
)
def test_all_queries_return_expected_ids_on_loaded_dataset(
    frame, warehouse, dataset, ids
):
    tables, questions = DATASETS[dataset]
    load_dataset(
        warehouse,
        {
            table: frame(ROWS_BY_TABLE[table][0], *ROWS_BY_TABLE[table][1])
            for table in tables
            if table in ROWS_BY_TABLE
        },
    )
    assert collect_sorted_rows(combine_answers(warehouse, questions.values())) == list(
        enumerate(ids, 1)
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_foreign_keys_reference_tables_in_same_dataset(dataset):
    tables = DATASETS[dataset].tables
    assert {
        field.parent for table in tables for field in table.fields if field.parent
    } <= {t.name for t in tables}
