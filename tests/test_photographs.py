"""Test photograph scoring and hand detection on synthetic images with manually computed results."""

import struct
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from smeltery.signs import images, templates
from smeltery.signs.hands import _find_largest_component_bbox, detect_hands
from smeltery.signs.models import load_model
from smeltery.signs.photographs import decode_files, score_photographs
from smeltery.sources.tables import Table
from tests.support import get_executed_plan, create_dataframe, collect_dicts

# Colours in BGR channel order.
RED = (0, 0, 255)
BLUE = (255, 0, 0)
SKIN = (60, 100, 130)


def write_bitmap(path: Path, image: np.ndarray) -> None:
    height, width, _ = image.shape
    scanlines = np.pad(image[::-1].reshape(height, -1), ((0, 0), (0, -3 * width % 4)))
    header = struct.pack(
        "<2sIIIIiiHH24x", b"BM", 54 + scanlines.size, 0, 54, 40, width, height, 1, 24
    )
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(header + scanlines.astype(np.uint8).tobytes())


def test_photographs_are_scored_and_unreadable_files_reported(spark, tmp_path):
    write_bitmap(tmp_path / "in/halves.bmp", np.array([[RED] * 27 + [BLUE] * 29] * 40))
    write_bitmap(tmp_path / "in/dot.bmp", np.array([[(255, 255, 255)]]))
    (tmp_path / "in/notes.bmp").write_text("not a picture")
    examples = [
        {"label": label, "pixels": [value] * 784}
        for label, value in enumerate((0, 255))
    ]
    model = Table(spark, str(tmp_path / "model"))
    model.replace(templates.fit(create_dataframe(spark, images.SCHEMA, examples)))

    scored_df = score_photographs(
        spark, str(tmp_path / "in"), load_model(spark, model.path)
    )
    columns = ("status", "width", "height", "pixels", "letter")
    assert {
        Path(row["path"]).stem: [row[name] for name in columns]
        for row in collect_dicts(scored_df)
    } == {
        "halves": ["scored", 56, 40, ([76] * 13 + [53] + [29] * 14) * 28, "A"],
        "dot": ["scored", 1, 1, [255] * 784, "B"],
        "notes": ["unreadable", None, None, None, None],
    }


def test_small_photographs_are_batched_into_tasks_without_shuffle(spark, tmp_path):
    for i in range(800):
        write_bitmap(tmp_path / f"in/{i}.bmp", np.array([[RED]]))
    model = templates.TemplateScorer(
        create_dataframe(spark, "label int, template array<int>", [(0, [0] * 784)])
    )

    scored_df = score_photographs(spark, str(tmp_path / "in"), model)
    assert len(scored_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert "Exchange" not in get_executed_plan(scored_df)
    assert scored_df.filter("letter = 'A'").count() == 800


def test_detect_hands_selects_component_with_largest_contour_area(spark, tmp_path):
    def write_frame(name: str, *rectangles: tuple) -> None:
        image = np.full((200, 400, 3), BLUE)
        for top, left, height, width, colour in rectangles:
            image[top : top + height, left : left + width] = colour
        write_bitmap(tmp_path / f"{name}.bmp", image[:, ::-1])

    # Dilation adds 2 px per side, so a 52 px square has a contour area of 55 x 55 minus corners.
    write_frame("enough", (60, 100, 52, 52, SKIN))
    write_frame("small", (60, 100, 51, 51, SKIN), (10, 200, 3, 150, SKIN))
    write_frame("tie", (120, 50, 60, 60, SKIN), (20, 300, 60, 60, SKIN))
    write_frame(
        "ring",
        (20, 20, 80, 80, SKIN),
        (50, 200, 100, 100, SKIN),
        (58, 208, 84, 84, BLUE),
    )
    write_frame("full", (0, 0, 200, 400, SKIN))
    (tmp_path / "notes.bmp").write_text("not a picture")

    detections = collect_dicts(detect_hands(decode_files(spark, str(tmp_path))))
    hands = {Path(row["path"]).stem: row for row in detections}
    bbox_columns = ("x_min", "y_min", "x_max", "y_max")
    bboxes = {
        name: row["hand_found"] and [row[c] for c in bbox_columns]
        for name, row in hands.items()
    }
    assert bboxes == {
        "enough": [58, 18, 194, 154],
        "small": False,
        "tie": [258, 0, 400, 122],
        "ring": [158, 8, 342, 192],
        "full": [0, 0, 400, 200],
        "notes": False,
    }
    assert hands["full"]["pixels"] == pytest.approx([104.41 / 255] * 784)


def test_largest_component_bbox_avoids_allocating_per_pixel_labels():
    mask = np.zeros((1000, 1000), bool)
    mask[100:900, 200:700] = True
    mask[300:500, 300:500] = False
    # This region touches the ring only diagonally (8-connectivity).
    mask[900:950, 700:760] = True
    tracemalloc.start()
    bbox = _find_largest_component_bbox(mask)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bbox == (200, 100, 760, 950)
    assert peak_bytes < 4 * mask.size
