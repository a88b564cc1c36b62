"""Licence notices in documents, by matching statistics on a generalised suffix automaton.

One automaton holds the words of all licence templates.  Documents stream
through it word by word; at each word it knows the longest run of preceding
words that occurs in any template, and by its suffix links that of each single
template.  The runs of a document are chained in template order into spans that
may skip a few words, and a template counts as present where a span covers
enough of it.  Short fixed phrases are templates too, found wherever they stand
in full.

Only stretches in which every word belongs to some template are walked; those
are found for whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm.texts import ALPHANUMERIC, LOWER, in_slices, scan_words, text_bytes
from quipu.session import read_input

#: Phrases that name a licence by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Opening or naming sentences of common licences and notices. A licence whose name adds words to another's
#: needs its own entry: spans skip words, so its notices would count as the other's.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("lgpl-3", "gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl-2", "licensed under the gnu lesser general public license version 2 1"),
    ("lgpl-2", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-2", "gnu library general public license as published by the free software foundation either version 2 of the license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc", "creative commons attribution non commercial 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    ("cc-by-sa", "creative commons attribution share alike 4 0 international license"),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-nd", "creative commons attribution noderivs 4 0 international license"),
    ("cc-by-nd", "creative commons attribution no derivatives 4 0 international license"),
    ("cc-by", "creative commons attribution 4 0 international license"),
]
#: Shortest run of words that joins a span, words that a span may skip, and the share of a template it must cover.
RUN_WORDS, GAP_WORDS, COVERED = 3, 4, 0.9

#: A run of words shared with a template: its end in the text, its end in the template, its number of words.
Run = tuple[int, int, int]


class LicenceAutomaton:
    """Suffix automaton over several word sequences, with the places where each state's words end."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in phrases + templates]
        self.n_phrases = len(phrases)
        sequences = [text.split() for _, text in phrases + templates]
        self.sequences = sequences
        self.lengths = [len(s) for s in sequences]
        vocabulary = sorted({w for s in sequences for w in s})
        data, offsets = text_bytes(pa.array(vocabulary))
        hashes = scan_words(data, offsets, ALPHANUMERIC).hashes
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        number = {vocabulary[i]: n for n, i in enumerate(order)}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for which, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, number[word])
                self.ends[last].add((which, at + 1))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        numbers = [[number[w] for w in words] for words in sequences]
        self.phrases, self.runs = zip(*(self._matches(state, numbers) for state in range(len(self.size))))

    def _add(self, size: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.size.append(size)
        self.link.append(link)
        self.ends.append(set())
        return len(self.size) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly ``state``'s words plus ``word``, cut out of a longer one if needed."""
        target = self.next[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        part = self._add(self.size[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.size[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary number of each word, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def _matches(self, state: int, numbers: list[list[int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """What ends in a state: (phrase, words) for whole phrases and (template, end in it, most words, its next word) for runs."""
        phrases, runs, seen = [], [], set()
        while state > 0 and self.size[state] >= RUN_WORDS:
            # Shorter suffixes end in places that the longest run does not end in.
            for which, end in sorted(self.ends[state] - seen):
                if which >= self.n_phrases:
                    runs.append((which, end, self.size[state], numbers[which][end] if end < self.lengths[which] else -2))
                elif end == self.lengths[which] <= self.size[state]:
                    phrases.append((which, end))
            seen |= self.ends[state]
            state = self.link[state]
        return phrases, runs

    def scan(self, words: list[int], start: int, places: list[tuple[int, int]], runs: dict[int, list[Run]]) -> None:
        """Add what stands in a stretch of known words that begins at word ``start`` of its document.

        ``places`` gets (phrase, first word) for each place of a phrase; ``runs``
        gets, by template, each run of words that neither the text nor the
        template continues alike.
        """
        state = length = 0
        for at, (word, following) in enumerate(zip(words, [*words[1:], -1]), start + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            if length < RUN_WORDS:
                continue
            for which, size in self.phrases[state]:
                if size <= length:
                    places.append((which, at - size))
            for which, t_end, most, expected in self.runs[state]:
                if following != expected:
                    runs.setdefault(which, []).append((at, t_end, min(length, most)))

    def spans(self, runs: dict[int, list[Run]]) -> list[tuple[int, int, int]]:
        """(template, first word, end) for each span of a document's runs that covers enough of a template.

        A span gives way to one that matches all its words and more, or the same
        words with less of its template missing: a CC BY-NC notice has every word
        of a CC BY notice.
        """
        found = []
        for which, own in runs.items():
            if sum(size for _, _, size in own) >= COVERED * self.lengths[which]:
                found += [(which, words, len(words) / self.lengths[which]) for words in self._chain(which, own)]
        by_word: dict[int, list[tuple[set[int], float]]] = {}
        for _, words, share in found:
            for word in words:
                by_word.setdefault(word, []).append((words, share))
        return [
            (which, min(words), max(words) + 1)
            for which, words, share in found
            if not any(words < others or (words == others and share < more) for others, more in by_word[min(words)])
        ]

    def _chain(self, which: int, runs: list[Run]) -> list[set[int]]:
        """Matched words of each span: runs of one template that follow each other in both the text and the template.

        Each run continues the chain that covers most. A number of the template is
        never skipped between runs, as it tells versions apart.
        """
        template = self.sequences[which]
        chains: list[tuple[int, int, int]] = []  # words covered, words of the last run that count, run before it
        spans: list[set[int]] = []
        for n, (end, t_end, size) in enumerate(runs):
            best = (size, size, -1)
            for before in range(n - 1, -1, -1):
                last, t_last, _ = runs[before]
                if end - size - last > GAP_WORDS:
                    break
                new = min(size, end - last, t_end - t_last)
                if new <= 0 or end - new - last > GAP_WORDS or any(w.isdigit() for w in template[t_last : t_end - new]):
                    continue
                best = max(best, (chains[before][0] + new, new, before), key=lambda chain: chain[0])
            chains.append(best)
            if best[0] < COVERED * len(template):
                continue
            words, at = set(), n
            while at >= 0:
                words.update(range(runs[at][0] - chains[at][1], runs[at][0]))
                at = chains[at][2]
            if not spans or min(words) > max(spans[-1]):
                spans.append(words)
            elif len(words) > len(spans[-1]):
                spans[-1] = words
        return spans


def scan_licences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``id_col``, ``n_words``, ``places`` (label and first word of every
    phrase) and ``spans`` (label, first word and end of every notice).  NULL and
    empty texts have neither.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenceAutomaton(PHRASES, TEMPLATES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in in_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = scan_words(LOWER[data], offsets, ALPHANUMERIC)
            number = automaton.number(words.hashes)
            # Stretches of known words, cut at row starts.
            known = number >= 0
            opens = known.copy()
            opens[1:] &= ~known[:-1]
            heads = words.first[:-1][np.diff(words.first) > 0]
            opens[heads] = known[heads]
            firsts = np.flatnonzero(opens)
            ends = np.minimum.reduceat(np.where(known, len(known), np.arange(len(known))), firsts) if len(firsts) else firsts
            ends = np.minimum(ends, np.append(firsts[1:], len(known)))
            places, spans = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            long = ends - firsts >= RUN_WORDS
            firsts, ends = firsts[long], ends[long]
            rows = np.searchsorted(words.first, firsts, side="right") - 1
            runs: dict[int, dict[int, list[Run]]] = {}
            for row, first, end, base in zip(rows.tolist(), firsts.tolist(), ends.tolist(), words.first[rows].tolist()):
                automaton.scan(number[first:end].tolist(), first - base, places[row], runs.setdefault(row, {}))
            for row, own in runs.items():
                spans[row] = [{"label": automaton.labels[w], "first": a, "end": b} for w, a, b in automaton.spans(own)]
            places = [[{"label": automaton.labels[w], "first": a} for w, a in own] for own in places]
            place = [("label", pa.string()), ("first", pa.int64())]
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_words": np.diff(words.first).astype(np.int64),
                    "places": pa.array(places, pa.list_(pa.struct(place))),
                    "spans": pa.array(spans, pa.list_(pa.struct([*place, ("end", pa.int64())]))),
                }
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(
        scan, "id long, n_words long, places array<struct<label:string,first:long>>, spans array<struct<label:string,first:long,end:long>>"
    )
    return found.withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document. The score is the share of its labels that a fixed phrase confirms, halved for the rest."""
    found = scan_licences(read_input(spark, data_dir, "documents"), "doc_id", "text")
    base = F.array_sort(F.array_distinct("places.label"))
    labels = F.array_sort(F.array_union("places.label", "spans.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.first").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size(labels) == 0, 0.0).otherwise((F.size(base) + F.size(labels)) / (2.0 * F.size(labels))).alias("score"),
    )
