"""Job parameters with the defaults of the live sentiment job.

Every constant of the original job is a parameter here: tracked keywords,
routed languages and their output labels, window length and slide, report
cadence, watermark delay and the per-language length of the top-k report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Routed languages and the label each is reported under (Portuguese is
# reported as "br", like its word-list files).
DEFAULT_LABELS = {"en": "en", "it": "it", "pt": "br"}

# Top-k report length per language.
DEFAULT_TOP_K = {"en": 100, "it": 10, "pt": 10}

# Header text of the top-k report per language.
DEFAULT_REPORT_TITLES = {
    "en": "English",
    "it": "Italian sentiment",
    "pt": "Brazilian sentiment",
}


@dataclass(frozen=True)
class JobConfig:
    keywords: tuple[str, ...] = ("COVID",)
    labels: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_LABELS))
    window_seconds: int = 60
    slide_seconds: int = 5
    watermark_seconds: int = 10
    top_k: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_TOP_K))
    report_titles: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_REPORT_TITLES))

    @property
    def languages(self) -> list[str]:
        return list(self.labels)

    @property
    def window(self) -> str:
        return f"{self.window_seconds} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_seconds} seconds"

    @property
    def watermark(self) -> str:
        return f"{self.watermark_seconds} seconds"

    @property
    def windows_per_row(self) -> int:
        return self.window_seconds // self.slide_seconds


DEFAULT = JobConfig()
