"""The log-tail source: complete lines once, partial lines held back, restarts resume,
truncated files are read again."""

import os

from logloom.sources.tail import LogTailReader
from logloom.streaming.jobs import log_tail_ingest


def _lines(df):
    return sorted((r.file_name, r.line_no, r.line) for r in df.collect())


def test_tail_resumes_and_holds_back_partial_lines(spark, scratch):
    folder = os.path.join(scratch, "logs")
    root = os.path.join(scratch, "job")
    os.makedirs(os.path.join(folder, "node1"))
    a = os.path.join(folder, "node1", "a.log")
    b = os.path.join(folder, "b.log")
    # Made-up log lines for the test, including an empty line and a carriage return.
    with open(a, "wb") as f:
        f.write(b"[info]\tmain\tDate:20240220000000\n\n[warn]\tx\ty\r\n[err")
    with open(b, "wb") as f:
        f.write("ü中\n".encode("utf-8"))
    first = _lines(log_tail_ingest(spark, folder, root))
    assert first == [
        ("b.log", 1, "ü中"),
        ("node1/a.log", 1, "[info]\tmain\tDate:20240220000000"),
        ("node1/a.log", 2, ""),
        ("node1/a.log", 3, "[warn]\tx\ty\r"),
    ]
    with open(a, "ab") as f:
        f.write(b"or]\tm\tc\n")
    with open(os.path.join(folder, "skip.txt"), "wb") as f:
        f.write(b"not a log\n")
    second = _lines(log_tail_ingest(spark, folder, root))
    assert second == sorted(first + [("node1/a.log", 4, "[error]\tm\tc")])
    # Nothing new: a restart delivers nothing twice.
    assert _lines(log_tail_ingest(spark, folder, root)) == second


def test_tail_decodes_with_chosen_charset(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "c.log"), "wb") as f:
        f.write("café\n".encode("latin-1"))
    assert _lines(log_tail_ingest(spark, folder, os.path.join(scratch, "job"), charset="latin-1")) == [("c.log", 1, "café")]


def test_a_file_is_numbered_by_several_tasks(spark, scratch):
    folder, root = os.path.join(scratch, "logs"), os.path.join(scratch, "job")
    os.makedirs(folder)
    texts = {name: [f"{name} {k} " + "x" * (k % 7) for k in range(n)] for name, n in (("a.log", 90), ("b.log", 1), ("c.log", 40))}
    whole = {name: "".join(f"{t}\n" for t in own).encode() for name, own in texts.items()}
    for begin, end in ((0, 0.5), (0.5, 1)):
        for name, data in whole.items():
            _write(os.path.join(folder, name), data[int(len(data) * begin) : int(len(data) * end)], "ab")
        found = _lines(log_tail_ingest(spark, folder, root, range_bytes=100))
    assert found == sorted((name, k, t) for name, own in texts.items() for k, t in enumerate(own, 1))


def _write(path, data, mode="wb"):
    with open(path, mode) as f:
        f.write(data)


def test_shrunken_file_is_read_again_once_and_numbered_from_one(spark, scratch):
    folder, root = os.path.join(scratch, "logs"), os.path.join(scratch, "job")
    os.makedirs(folder)
    path = os.path.join(folder, "a.log")
    _write(path, b"one\ntwo\nthree\n")
    old = [("a.log", 1, "one"), ("a.log", 2, "two"), ("a.log", 3, "three")]
    assert _lines(log_tail_ingest(spark, folder, root)) == sorted(old)
    _write(path, b"new\n")
    assert _lines(log_tail_ingest(spark, folder, root)) == sorted([*old, ("a.log", 1, "new")])
    assert _lines(log_tail_ingest(spark, folder, root)) == sorted([*old, ("a.log", 1, "new")])
    _write(path, b"next\n", "ab")
    assert _lines(log_tail_ingest(spark, folder, root)) == sorted([*old, ("a.log", 1, "new"), ("a.log", 2, "next")])


def test_shrink_while_running_then_restart_delivers_nothing_twice(scratch):
    path = os.path.join(scratch, "a.log")
    _write(path, b"one\ntwo\n")
    running = LogTailReader({"path": scratch})
    first = running.latestOffset()
    _write(path, b"new\n")
    second = running.latestOffset()
    lines = [row for part in running.partitions(first, second) for row in running.read(part)]
    assert lines == [("a.log", 0, "new")]
    restarted = LogTailReader({"path": scratch})
    assert restarted.latestOffset() == second
    assert restarted.partitions(second, restarted.latestOffset()) == []


def test_ranges_of_a_file_hold_each_line_once(scratch):
    lines = ["", "a", "bc", "", "a line longer than several ranges", "ü中", "end"]
    data = "".join(f"{line}\n" for line in lines).encode()
    _write(os.path.join(scratch, "a.log"), data + b"half")
    for size in range(1, len(data) + 2):
        reader = LogTailReader({"path": scratch, "rangeBytes": str(size)})
        parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
        assert len(parts) == -(-len(data) // size)
        assert [row[2] for part in parts for row in reader.read(part)] == lines


def test_one_task_reads_many_small_files(scratch):
    for k in range(50):
        _write(os.path.join(scratch, f"{k:02}.log"), f"one {k}\ntwo {k}\nhalf".encode())
    reader = LogTailReader({"path": scratch})
    (part,) = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [(name, line) for name, _, line in reader.read(part)] == [(f"{k:02}.log", f"{n} {k}") for k in range(50) for n in ("one", "two")]
