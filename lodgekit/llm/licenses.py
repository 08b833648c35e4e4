"""License scans by sentence rules.

A text is cut into sentences, each is normalised (lower case, letters and digits
only) and looked up among known license sentences.  The identifiers found, in
order, are then matched against the ordered sentence sequence of each license.
The two tables are constants of fixed size, so the scan is one projection over
the documents: no user functions and no shuffle.  SPDX lines name their licenses
themselves and are read whatever the license is.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.corpus import read_table

#: Known sentences of license texts and notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-notice-full": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
}

#: Each license's sentence sequences; a text carries the license if it holds one of them in order.
LICENSE_RULES = (
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-full"]),
    ("Apache-2.0", ["apache-notice-long", "apache-compliance"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
)

#: Titles of full license texts, and sentences that stand for one license alone.
WHOLE_SENTENCES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
)

#: Licenses of the Free Software Foundation, whose notices differ in the name and version only.
GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

#: Names that short notices such as "Licensed under the ..." give a license.
SHORT_NAMES = (
    ("Apache-2.0", ("Apache License 2.0", "Apache License, Version 2.0", "Apache-2.0 License", "Apache 2.0 License")),
    ("MIT", ("MIT License",)),
    ("BSD-2-Clause", ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License")),
    ("MPL-2.0", ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0 License")),
    ("EPL-1.0", ("Eclipse Public License 1.0", "Eclipse Public License, Version 1.0")),
    ("EPL-2.0", ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0")),
    ("ISC", ("ISC License",)),
    ("Unlicense", ("Unlicense",)),
    ("CC0-1.0", ("CC0 1.0 Universal License", "CC0 1.0 License", "CC0 License")),
    *(
        (name, tuple(f"GNU {kind} Public License{v}{version}" for v in (" ", " v", ", version ")))
        for name, kind, version in GNU_LICENSES
    ),
)


def _plain(sentence: str) -> str:
    """What ``_normal`` makes of an ASCII sentence."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _all_sentences() -> tuple[dict[str, str], tuple[tuple[str, list[str]], ...]]:
    """Identifiers by normalised sentence, and the rules, of all tables together."""
    alone = list(WHOLE_SENTENCES)
    for (name, kind, version), what in product(GNU_LICENSES, ("program", "library", "software", "file")):
        # The normal form has no punctuation, so "software:" and "software;" are one.
        free = f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
        by = "as published by the Free Software Foundation"
        alone += [
            (f"{name}-or-later", f"{free} {by}; either version {version} of the License, or (at your option) any later version."),
            (name, f"{free} {by}, version {version}."),
            (name, f"{free} {by}; version {version} of the License."),
            (name, f"{free} version {version} {by}."),
        ]
    for name, names in SHORT_NAMES:
        for start, the, called in product(
            ("", "This work is ", "This project is ", "This software is "), ("licensed under", "released under"), names
        ):
            alone += [(name, f"{start}{the} the {called}."), (name, f"{start}{the} {called}.")]
    known = {_plain(sentence): name for name, sentence in SENTENCES.items()}
    for name, sentence in alone:
        known.setdefault(_plain(sentence), f"{name.lower()}-statement")
    return known, (*LICENSE_RULES, *((name, [f"{name.lower()}-statement"]) for name in dict.fromkeys(n for n, _ in alone)))


KNOWN_SENTENCES, ALL_RULES = _all_sentences()

_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
SPDX_LINE = rf"(?i)SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)"


#: Every known sentence holds one of these, so other texts and sentences are passed over quickly.
STEMS = ("licen", "permi", "redistribut", "warranty", "endorse", "public domain", "cc0")


def _holds_stem(text: Column) -> Column:
    lower = F.lower(text)
    return reduce(or_, [F.contains(lower, F.lit(stem)) for stem in STEMS])


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _identifiers(sentences: Column) -> Column:
    """Identifiers of the known ones among ``sentences``, in order."""
    known = F.create_map(*[F.lit(c) for pair in KNOWN_SENTENCES.items() for c in pair])
    likely = F.filter(sentences, _holds_stem)
    return F.filter(F.transform(likely, lambda s: F.element_at(known, _normal(s))), lambda i: i.isNotNull())


def _spdx_licenses(text: Column) -> Column:
    """Licenses named by SPDX lines, without the exceptions granted ``WITH`` them."""
    named = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), " AND ")
    names = F.split(F.regexp_replace(named, r"(?i)[()]|\s+WITH\s+\S+", ""), r"(?i)\s+(?:AND|OR)\s+")
    return F.filter(names, lambda name: name != "")


def with_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses``, both empty arrays where nothing is known.

    Sentences are read twice, line by line and with wrapped lines joined, so a
    notice on a line of its own is found whatever stands before it.  A null text
    has no sentences.  Every row is judged alone.
    """
    text = F.coalesce("text", F.lit(""))
    by_line = F.split(text, r"\s*\n\s*|(?<=[.;:!?])\s+(?=\p{Lu})")
    joined = F.split(F.regexp_replace(text, r"(?<!\n)[ \t]*\n[ \t]*(?!\n)", " "), r"\n+|(?<=[.:!?])\s+(?=\p{Lu})")
    nothing = F.array().cast("array<string>")
    found = docs.withColumns(
        {
            name: F.when(_holds_stem(text), _identifiers(sentences)).otherwise(nothing)
            for name, sentences in (("_by_line", by_line), ("_joined", joined))
        }
    ).withColumn("_spdx", F.when(_holds_stem(text), _spdx_licenses(text)).otherwise(nothing))

    def holds(column: str, names: list[str]) -> Column:
        """Whether the rule's sentences stand in order, apart from those that a longer rule uses up."""
        rule, left = f",{','.join(names)},", F.concat(F.lit(","), F.array_join(column, ","), F.lit(","))
        longer = {f",{','.join(other)}," for _, other in ALL_RULES} - {rule}
        for other in sorted((o for o in longer if rule in o), key=len, reverse=True):
            left = F.replace(left, F.lit(other), F.lit(",,"))
        return F.contains(left, F.lit(rule))

    licenses = F.array_distinct(
        F.filter(
            F.array(
                *[F.when(holds("_by_line", names) | holds("_joined", names), F.lit(name)) for name, names in ALL_RULES]
            ),
            lambda name: name.isNotNull(),
        )
    )
    return found.withColumns(
        {
            "license_sentences": F.array_union(
                F.array_union("_by_line", "_joined"),
                F.when(F.size("_spdx") > 0, F.array(F.lit("spdx-line"))).otherwise(nothing),
            ),
            "licenses": F.array_union(licenses, "_spdx"),
        }
    ).drop("_by_line", "_joined", "_spdx")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses each document carries; documents without any known license sentence are left out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_licenses(docs).where(F.size("license_sentences") > 0).select("doc_id", "licenses", "license_sentences")
