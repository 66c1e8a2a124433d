"""Pure-Python reference for applying a fitted license model to each paragraph and template."""

import re
from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import numpy as np

from neuraltable.llm.licenses import LicenseModel


class ReferenceLicenseScanner:
    def __init__(self, model: LicenseModel) -> None:
        self.model = model
        self.templates = defaultdict(list)
        self.numbers = {ngram: i for i, ngram in enumerate(model.ngrams)}
        for key, rows in groupby(
            model.templates, itemgetter("label", "is_weak", "template")
        ):
            self.templates[key[:2]].append({row["feature"]: row for row in rows})

    def notices(self, text: str | None) -> list[tuple]:
        """Return the license notices confirmed by a template match.

        Each is a tuple of paragraph index, family, probability, similarity and n-gram match count.
        """
        notices = []
        for index, paragraph in enumerate(
            re.split(r"\n[ \t\r]*\n|(?<=[.!?])\n", text or "")
        ):
            normalized = re.sub(
                r"v?[1-9][0-9.]*", " 1 ", paragraph.lower().replace("licenc", "licens")
            )
            words = re.findall(r"[^\W_]+", normalized)
            hits = self._hits(["^", *words, "$"])
            features = list({feature for _, feature in hits})
            logits = self.model.biases + self.model.weights[features].sum(axis=0)
            probs = 1 / (1 + np.exp(-logits))
            for label in np.flatnonzero(probs >= 0.1):
                weak_templates = self.templates[label, True] if len(words) <= 30 else []
                candidates = self.templates[label, False] + weak_templates
                runs = [
                    run for template in candidates for run in self._runs(hits, template)
                ]
                if runs:
                    scores = probs[label], *max(runs)[::-1]
                    notices.append((index, self.model.families[label], *scores))
        return notices

    def _hits(self, words: list[str]) -> list[tuple[int, int]]:
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words) - 1)
            for n in (1, 2)
        )
        return [
            (pos, self.numbers[ngram]) for pos, ngram in ngrams if ngram in self.numbers
        ]

    def _runs(
        self, hits: list[tuple[int, int]], template: dict
    ) -> list[tuple[int, float]]:
        matches = sorted(
            (pos, template[feature]["offset"], feature)
            for pos, feature in hits
            if feature in template
        )
        runs, prev = [], (0, 10**9)
        for pos, offset, feature in matches:
            if template[feature]["is_heading"] and pos != offset:
                continue
            if offset <= prev[1] or abs(pos - prev[0] - (offset - prev[1])) > 6:
                runs.append([])
            runs[-1].append(feature)
            prev = pos, offset
        required = {feature for feature, row in template.items() if row["required"]}
        complete_runs = (run for run in runs if required <= set(run))
        scored = (
            (len(run), round(sum(template[feature]["weight"] for feature in run), 6))
            for run in complete_runs
        )
        return [run for run in scored if run[1] >= 0.6]
