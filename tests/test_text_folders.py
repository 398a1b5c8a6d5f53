"""Text folder readers: whitespace list files and anchor files read from plain folders."""

from __future__ import annotations

from detectframe.sources.anchors import read_anchor_folder, read_anchors
from detectframe.sources.lists import read_list_folder


def test_list_folder(spark, tmp_path):
    # Made-up list file: a wrong count line, a header, padded fields, CRLF endings and a bad row.
    (tmp_path / "list_bbox.txt").write_text(
        "9\r\nimage_name  x_1  y_1  x_2  y_2\r\nimg/A/img_1.jpg   007 010 100 120\r\nimg/A/img_2.jpg 1 2 x 4\r\n\r\n",
        encoding="utf-8", newline="")
    rows = sorted(tuple(r) for r in read_list_folder(spark, str(tmp_path), "bbox").collect())
    assert rows == [("list_bbox.txt", 3, "bbox", "img/A/img_1.jpg", None, 7, 10, 100, 120, True),
                    ("list_bbox.txt", 4, "bbox", "img/A/img_2.jpg", None, None, None, None, None, False)]


def test_anchor_folder(spark, tmp_path):
    (tmp_path / "anchors_k2.txt").write_text("0.1, 0.2,0.3 ,0.4\n0.5, 0.5\n", encoding="utf-8")
    (tmp_path / "anchors_odd.txt").write_text("0.1, 0.2, 0.3\n", encoding="utf-8")
    rows = {(r.file_name, r.anchor_idx): r for r in read_anchors(read_anchor_folder(spark, str(tmp_path))).collect()}
    assert (rows[("anchors_k2.txt", 1)].anchor_w, rows[("anchors_k2.txt", 1)].anchor_h) == (0.3, 0.4)
    assert not rows[("anchors_odd.txt", None)].valid
