"""Dictionary JSON and postings CSV sources."""

import os

from hirelens import schemas
from hirelens.sources.csv import read_csv, read_postings_csv, write_csv
from hirelens.sources.dictionary import dictionary_terms, json_text, read_dictionary_json


def test_dictionary_json_keeps_order(spark, scratch_dir):
    mapping = {"Zeta": ["sql", "python"], "Alpha": ["dashboard", "sql"], "Mid": ["dashboard", "c++"]}
    path = os.path.join(scratch_dir, "dict.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(json_text(mapping))
    table = read_dictionary_json(spark, path)
    assert [(r["cat_pos"], r["category"]) for r in table.orderBy("cat_pos").collect()] == [
        (1, "Zeta"), (2, "Alpha"), (3, "Mid")]
    terms = {r["skill_name"]: (r["term_pos"], r["skill_category"]) for r in dictionary_terms(table).collect()}
    assert terms == {"sql": (1, "Zeta"), "python": (2, "Zeta"), "dashboard": (3, "Alpha"), "c++": (6, "Mid")}


def test_postings_csv_tokens_and_line_breaks(spark, scratch_dir):
    # Made-up postings file for the test, as another tool would write it.
    path = os.path.join(scratch_dir, "postings.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("src_seq,job_title,company,description,salary_min\n")
        f.write('1,"Data Analyst, ""Senior""",NA,"line one\nline two",50000\n')
        f.write("2,nan,Acme,,N/A\n")
    rows = read_postings_csv(spark, path, schemas.RAW_POSTINGS).orderBy("src_seq").collect()
    assert rows[0]["job_title"] == 'Data Analyst, "Senior"'
    assert rows[0]["company"] is None and rows[0]["description"] == "line one\nline two"
    assert rows[0]["salary_min"] == 50000.0
    assert rows[1]["job_title"] is None and rows[1]["salary_min"] is None and rows[1]["description"] is None


def test_csv_round_trip_keeps_tokens_and_blanks(spark, scratch_dir):
    df = spark.createDataFrame([(1, " NA ", "a,b\n\"c\""), (2, "nan", None)], "id long, a string, b string")
    write_csv(df, os.path.join(scratch_dir, "out"))
    back = read_csv(spark, os.path.join(scratch_dir, "out"), df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, " NA ", 'a,b\n"c"'), (2, "nan", None)]
