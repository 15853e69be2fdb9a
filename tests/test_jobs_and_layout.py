"""Entry-point jobs and the layout of what they write: files, folders, order."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from loglathe.operators.binning import bin_counts
from loglathe.plans import access, forum, index, lines, radius, telecom
from loglathe.sources.sinks import read_sequence_file


def parts(folder, pattern="part-*"):
    return sorted(glob.glob(os.path.join(folder, pattern)))


def read_lines_of(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read().split("\n")[:-1]


def test_hour_profile_job_writes_a_sequence_file(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-") + "/profile.seq"
    back = access.hour_profile_job(spark, out, sf001, "100.64.0.1", "2024-01-05 00:00:00", "2024-01-25 23:59:59")
    want = sorted(tuple(r) for r in access.access_hour_profile(spark, sf001).collect())
    assert sorted(tuple(r) for r in back.collect()) == want
    assert sorted((k, int(v)) for k, v in read_sequence_file(spark, out).collect()) == want


def test_stop_time_sort_files_are_range_ordered(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-") + "/sorted"
    rows = access.access_stop_time_sort(spark, sf001, 10, out)
    by_line = {}
    for r in rows.collect():
        by_line.setdefault(r["line"], r["stop_time"])
    files = parts(out)
    assert 1 < len(files) <= 10
    seq = [by_line[l] for f in files for l in read_lines_of(f)]
    assert len(seq) == rows.count()
    keys = [(t is not None, t) for t in seq]
    assert keys == sorted(keys)
    homes = {}
    for i, f in enumerate(files):
        for l in read_lines_of(f):
            homes.setdefault(by_line[l], set()).add(i)
    assert all(len(v) == 1 for v in homes.values())


def test_shuffle_writes_partition_files_and_keeps_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-") + "/shuffled"
    rows = telecom.shuffle_rows(spark, sf001, 7, 10, out)
    written = [l for f in parts(out) for l in read_lines_of(f)]
    src = [r["line"] for r in spark.read.parquet(f"{sf001}/sms_records.parquet").collect()]
    assert sorted(written) == sorted(src) and len(parts(out)) <= 10
    again = tempfile.mkdtemp(prefix="job-") + "/shuffled"
    telecom.shuffle_rows(spark, sf001, 7, 10, again)
    assert [l for f in parts(again) for l in read_lines_of(f)] == written
    other = tempfile.mkdtemp(prefix="job-") + "/shuffled"
    telecom.shuffle_rows(spark, sf001, 8, 10, other)
    assert [l for f in parts(other) for l in read_lines_of(f)] != written
    assert rows.count() == len(src)


def test_report_job_writes_one_ordered_file(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-") + "/report"
    counts = radius.radius_report_job(spark, f"{sf001}/radius_lines.parquet", out, "all", None,
                                      radius.ALL_FROM, radius.ALL_TO)
    files = parts(out)
    assert len(files) == 1
    ids = [l.split(",")[-1] for l in read_lines_of(files[0])]
    assert ids == sorted(ids, key=lambda s: s.encode())
    want = {r["event_type"]: r["events"] for r in radius.radius_event_counts(spark, sf001).collect()}
    assert counts == want


def test_delimited_text_is_one_file_and_replaced(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-") + "/tsv"
    first = sorted(tuple(r) for r in access.write_delimited_text(spark, sf001, output=out).collect())
    second = sorted(tuple(r) for r in access.write_delimited_text(spark, sf001, output=out).collect())
    assert first == second and len(parts(out)) == 1
    assert all("\t" in l for l in read_lines_of(parts(out)[0]))


def test_generator_writes_one_file_per_task(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-") + "/generated"
    forum.generate_random_comments(spark, sf001, 3, 100, 7, out)
    files = [f for f in parts(out) if os.path.getsize(f) > 0]
    assert len(files) == 3
    assert all(l.startswith("<row ") and l.endswith(" />") for f in files for l in read_lines_of(f))


def test_bins_are_folders_of_original_lines(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-") + "/apn"
    access.access_apn_bins(spark, sf001, out)
    counts = {r.bin: r.records for r in bin_counts(spark, out).collect()}
    want = {r[0]: r[1] for r in access.access_records(spark.read.parquet(f"{sf001}/access_lines.parquet"))
            .groupBy("called_st_id").count().collect()}
    assert counts == want
    years = tempfile.mkdtemp(prefix="job-") + "/years"
    forum.users_by_access_year(spark, sf001, years)
    names = sorted(os.path.basename(d) for d in glob.glob(years + "/year=*"))
    assert names and all(n[5:].isdigit() for n in names)
    assert all(len(glob.glob(f"{years}/{name}/*.parquet")) == 1 for name in names)
    tags = tempfile.mkdtemp(prefix="job-") + "/tags"
    forum.posts_by_tag_bins(spark, sf001, tags)
    assert {os.path.basename(d) for d in glob.glob(tags + "/bin=*")} <= \
        {"bin=hadoop-tag", "bin=hive-tag", "bin=pig-tag", "bin=hbase-tag", "bin=hadoop-post"}
    activity = tempfile.mkdtemp(prefix="job-") + "/activity"
    forum.user_activity_bins(spark, sf001, activity)
    assert {os.path.basename(d) for d in glob.glob(activity + "/bin=*")} == {"bin=below", "bin=above"}


def test_join_and_index_entry_points(spark, sf001):
    out = tempfile.mkdtemp(prefix="job-")
    telecom.subscriber_access_join_job(spark, f"{sf001}/subscribers.parquet", f"{sf001}/access_lines.parquet",
                                       out + "/joined", "anti", "100.64.0.1")
    want = telecom.subscriber_access_join_anti(spark, sf001)
    assert sorted(map(tuple, spark.read.parquet(out + "/joined").collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)
    spark.read.parquet(f"{sf001}/access_lines.parquet").select("line").write.text(out + "/lines")
    version = index.index_build_job(spark, out + "/lines", 3, out + "/index")
    assert spark.read.parquet(version + "/entries").count() == index.access_index_build(spark, sf001).count()
    bloom = forum.bloom_filter_job(spark, f"{sf001}/word_list.parquet", 1520, 0.01, out + "/bloom")
    assert (bloom.num_bits, bloom.num_hashes) == (14569, 7)


def test_pattern_query_job(spark):
    root = tempfile.mkdtemp(prefix="files-")
    os.makedirs(root + "/iac/20240301")
    with open(root + "/iac/20240301/a.csv", "w") as fh:
        fh.write("x,100.64.0.1,y\nx,100.64.0.1,y\nz,1.1.1.1,w\n")
    out = tempfile.mkdtemp(prefix="job-") + "/query"
    lines.pattern_query_job(spark, root, out, r"iac/202403.*", None, r".*,100\.64\.0\.1,.*")
    assert [r[0] for r in spark.read.text(out).collect()] == ["x,100.64.0.1,y"]


def test_written_xml_is_well_formed(spark, odd):
    import xml.etree.ElementTree as ET
    root = tempfile.mkdtemp(prefix="xml-")
    forum.post_comment_nesting(spark, odd, root + "/posts")
    forum.question_threads(spark, odd, root + "/threads")
    forum.comment_anonymize(spark, odd, output=root + "/anon")
    counts = {}
    for name in ("posts", "threads", "anon"):
        for f in parts(root + "/" + name):
            for line in read_lines_of(f):
                el = ET.fromstring(line)
                counts[name] = counts.get(name, 0) + 1
                if name == "anon":
                    assert set(el.attrib) <= {"PostId", "Score", "Text", "CreationDate"}
                if name == "posts":
                    assert all(c.tag == "comment" for c in el)
    assert counts["posts"] == forum.posts(spark, odd).count()
    assert counts["anon"] == forum.comments(spark, odd).where("creation_date IS NOT NULL").count()
