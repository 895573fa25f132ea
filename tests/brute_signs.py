"""Brute-force reference implementations of template scoring and label smoothing over frames."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np


def has_valid_pixels(image: dict) -> bool:
    return len(image["pixels"] or ()) == 784 and None not in image["pixels"]


def get_training_images(images: list[dict]) -> list[dict]:
    return [
        i
        for i in images
        if i["origin"] == "train" and i["label"] is not None and has_valid_pixels(i)
    ]


def rank_labels(images: list[dict]) -> dict[int, list[tuple[int, float]]]:
    """Rank all labels by descending confidence for each valid test image or camera frame."""
    pixels_by_label = defaultdict(list)
    for image in get_training_images(images):
        pixels_by_label[image["label"]].append(image["pixels"])
    templates = {
        label: np.sum(rows, axis=0) // len(rows)
        for label, rows in pixels_by_label.items()
    }
    rankings = {}
    for image in images:
        if image["origin"] in ("test", "camera") and has_valid_pixels(image):
            distances = sorted(
                (int(((t - image["pixels"]) ** 2).sum()), label)
                for label, t in templates.items()
            )
            total_weight = sum(1 / (1 + distance) for distance, _ in distances)
            rankings[image["image_id"]] = [
                (label, 100 / (1 + d) / total_weight) for d, label in distances
            ]
    return rankings


def smoothed(frames: list[dict]) -> list[dict]:
    """Add a smoothed label and confidence to each frame using a sliding-window vote per session."""
    buffers, rows = defaultdict(list), []
    for frame in sorted(
        frames, key=lambda frame: (frame["frame_no"], frame["image_id"])
    ):
        buffer = buffers[frame["session_id"]]
        buffer.append(frame)
        window = buffer[-10:] if len(buffer) >= 5 else [frame]
        votes = Counter(row["raw_label"] for row in window)
        label = min(votes, key=lambda candidate: (-votes[candidate], candidate))
        confidence = fmean(
            row["confidence"] for row in window if row["raw_label"] == label
        )
        rows.append(
            frame | {"smoothed_label": label, "smoothed_confidence": confidence}
        )
    return rows
