"""Licence texts and notices, found by canonical digests.

A text is brought to a canonical form: lower case, no copyright lines, no
punctuation, one spelling for equivalent words, single spaces. Its digest is
then joined with the digests of known licences, whatever the line breaks,
quotation marks or copyright holder. Notices are shorter: they are looked for
in the canonical text, wherever they fill whole lines, and SPDX lines are read
as they stand.
"""

from __future__ import annotations

import hashlib
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that licence texts use alike: each is replaced by the second form.
EQUIVALENT = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("licences", "licenses"),
    ("licencing", "licensing"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("copyright owners", "copyright holders"),
    ("per cent", "percent"),
    ("favour", "favor"),
    ("honour", "honor"),
    ("organisation", "organization"),
    ("acknowledgement", "acknowledgment"),
    ("merchantibility", "merchantability"),
    ("http", "https"),
)

# Notices by which a document names its licence, besides the names below.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    *((f"GFDL-{v}-or-later", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU "
       f"Free Documentation License, Version {v} or any later version published by the Free Software Foundation;{rest}")
      for v in ("1.1", "1.2", "1.3")
      for rest in ("", " with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.")),
)
# Licences of the GNU project, whose notices follow one form.
GNU = (
    ("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
)
# Names that follow "licensed under the" and the like.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0 License"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "Artistic-1.0-Perl": ("Artistic License",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    **{f"GFDL-{v}": (f"GNU Free Documentation License, Version {v}", f"GFDL {v}") for v in ("1.1", "1.2", "1.3")},
    **{f"CC-{short}-4.0": (f"CC {short} 4.0", f"Creative Commons {name} 4.0 International License")
       for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                           ("BY-ND", "Attribution-NoDerivatives"))},
}
STATED = (
    r"(?:(?:this|the) (?:work|file|program|software|project|library|package|code|source code|document) is )?"
    r"(?:released|licensed|distributed|published|available) under (?:the terms of )?(?:the |an? )?|license "
)
SPDX = (
    r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
    r"(?:[ \t]+(?i:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*)*)"
)
# Canonical texts up to this length are found inside other texts too.
SHORT = 2000

# What differs between copies of one licence: a title, the publisher's address, the instructions after the terms.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "Zlib": ("zlib License", "The zlib License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"),
}
ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
TERMS_END = "END OF TERMS AND CONDITIONS"

COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright[ \t:]*(?:\(c\)|©|[0-9]{4}|[<\[])|\(c\)[ \t]*[0-9]{4}|©|all rights reserved)"
    r"[^\n]*$"
)


def canonical(text: Column) -> Column:
    """Canonical form of a text; line breaks stay, so that its lines can be told apart."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    # One pass finds out if any equivalent word occurs; most texts have none.
    changed = plain
    for other, usual in EQUIVALENT:
        changed = F.regexp_replace(changed, rf"\b{other.replace(' ', '[ \n]')}\b", usual)
    words = "|".join(other.replace(" ", "[ \n]") for other, _ in EQUIVALENT)
    return F.when(F.regexp_like(plain, F.lit(rf"\b(?:{words})\b")), changed).otherwise(plain)


def joined(plain: Column) -> Column:
    """A canonical text on one line, its copyright holder's name in the terms replaced by a general one."""
    line = F.trim(F.regexp_replace(plain, r"[ \n]+", " "))
    general = line
    for pattern, usual in (
        ("neither the names? of .{1,120}? nor the names of (?:its|their|any) contributors",
         "neither the name of the copyright holder nor the names of its contributors"),
        ("provided by .{1,120}? as is", "provided by the copyright holders and contributors as is"),
        ("in no event shall .{1,120}? be liable", "in no event shall the copyright holder or contributors be liable"),
    ):
        general = F.regexp_replace(general, pattern, usual)
    return F.when(F.contains(line, F.lit("redistribution and use in source and binary forms")), general).otherwise(line)


def digest(plain: Column) -> Column:
    """Digest of a canonical text, line breaks counting as spaces."""
    return F.sha2(joined(plain), 256)


def copies(name: str, text: str) -> list[str]:
    """The forms in which a licence text is handed on; the text itself comes last."""
    terms, end, _ = text.partition(TERMS_END)
    forms = [terms, terms + end, text] if end else [text]
    if re.search(ADDRESS, text):
        online = [
            re.sub(ADDRESS, "", re.sub(rf"write to the Free\s+Software\s+Foundation,\s+Inc\.,\s+{ADDRESS}",
                                       "see <https://www.gnu.org/licenses/>", form)) for form in forms
        ]
        forms = online + [re.sub(ADDRESS, place, form) for place in ADDRESSES for form in forms] + forms
    if name.startswith("BSD"):
        forms = [re.sub(r"(?m)^[0-9]\. ", "", text), *forms]
    return [f"{title}\n\n{form}" for title in TITLES.get(name, ()) for form in forms] + forms


def gnu_notices() -> list[tuple[str, str]]:
    """Standard notices of the GNU licences, for one version alone or for later ones too."""
    out = []
    for short, kind, versions in GNU:
        for v in versions:
            name, terms = f"{short}-{v if '.' in v else v + '.0'}", f"GNU {kind} Public License"
            for thing in ("program", "library", "file", "software", "package"):
                start = f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the {terms}"
                out += [
                    (f"{name}-or-later", f"{start} as published by the Free Software Foundation; either version {v}{of}, or "
                                         "(at your option) any later version.") for of in (" of the License", "")
                ]
                out += [(name, f"{start}{version} as published by the Free Software Foundation{rest}.") for version, rest in (
                    (f" version {v}", ""), (f", version {v},", ""), ("", f"; version {v} of the License"),
                    ("", f"; version {v}"))]
    return out


def license_names() -> dict[str, str]:
    """Licence id by each of its names."""
    names = {name: i for i, all_names in NAMES.items() for name in all_names}
    for short, kind, versions in GNU:
        for v in versions:
            i = f"{short}-{v if '.' in v else v + '.0'}"
            for name in (f"GNU {kind} Public License", f"GNU {short}", short):
                for number in {v, i.rpartition("-")[2]}:
                    names |= {f"{name}{mark}{number}": i for mark in (", version ", " v", " ")}
                    names |= {f"{name}{mark}{number} or later": f"{i}-or-later" for mark in (", version ", " v", " ")}
            names[f"{short}v{v}"] = i
    return names


def known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """(license_id, text) of the notices above and of the licence texts that come with the library.

    ``folder`` may name another folder of text files, each called after its licence.
    """
    texts = files(__package__).joinpath("license_texts").iterdir()
    own = sorted((p.name.removesuffix(".txt"), p.read_text()) for p in texts)
    forms = [(name, form) for name, text in own for form in copies(name, text)]
    known = spark.createDataFrame([*NOTICES, *gnu_notices(), *forms], "license_id string, text string")
    if folder is None:
        return known
    more = spark.read.text(folder, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)\.txt$", 1).alias("license_id"), F.col("value").alias("text")
    )
    return known.union(more)


def _lookup(ids: dict[str, str], key: Column) -> Column:
    """The id of a key; NULL for others."""
    if not ids:
        return F.lit(None).cast("string")
    return F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])[key]


def _notices(plain: Column, text: Column, texts: dict[str, str], names: dict[str, str]) -> Column:
    """Sorted ids of the licences that whole lines of a canonical text name, or SPDX lines of the text itself."""
    def either(keys: dict[str, str]) -> str:
        firsts: dict[str, list[str]] = {}
        for key in sorted(keys, key=len, reverse=True):
            first, _, rest = key.partition(" ")
            firsts.setdefault(first, []).append(f" {rest}" if rest else "")
        return "|".join(f"{first}(?:{'|'.join(rests)})" for first, rests in firsts.items())

    short = {t: i for t, i in texts.items() if 0 < len(t) <= SHORT}
    more = "(?: see (?:the )?license(?: file| txt| md)? for (?:more |the full )?(?:details|information|text))?"
    spaced = rf"(?:(?:{STATED})(?:{either(names)}){more}" + (f"|{either(short)})" if short else ")")
    lines = F.regexp_extract_all(plain, F.lit("(?m)^ ?" + spaced.replace(" ", r"[ \n]++") + " ?$"), F.lit(0))
    key = lambda m: F.trim(F.regexp_replace(m, r"[ \n]+", " "))
    name = lambda m: F.regexp_replace(F.regexp_replace(key(m), f"^(?:{STATED})", ""), f"{more}$", "")
    stated = F.transform(lines, lambda m: F.coalesce(_lookup(short, key(m)), _lookup(names, name(m))))
    # A longer text can only be a line of its own; its length is compared first.
    long = {t: i for t, i in texts.items() if len(t) > SHORT}
    whole = F.filter(F.split(plain, "\n"), lambda m: F.length(m) > SHORT)
    whole = F.transform(whole, lambda m: F.when(F.length(F.trim(m)).isin(sorted({len(t) for t in long})), F.sha2(F.trim(m), 256)))
    digests = {hashlib.sha256(t.encode()).hexdigest(): i for t, i in long.items()}
    terms = F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))
    spdx = F.flatten(F.transform(terms, lambda t: F.regexp_extract_all(
        F.regexp_replace(t, r"(?i)[ \t]WITH[ \t]+[^ \t]+|[ \t](?:AND|OR)(?=[ \t])", " "), F.lit("[A-Za-z0-9.+:-]+"), F.lit(0))))
    spdx = F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), spdx).otherwise(F.array().cast("array<string>"))
    found = F.concat(stated, F.transform(whole, lambda d: _lookup(digests, d)), spdx)
    return F.array_sort(F.array_distinct(F.array_compact(found)))


def find_licenses(
    docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which documents are a known licence text, or state one in lines of their own.

    One row per document: its id, ``text_digest`` (of the canonical text),
    ``license_id`` (licence of which the document is the whole text, or NULL)
    and ``notices`` (sorted licence ids named by whole lines, or by SPDX lines,
    whose ids are given as written). NULL and empty texts match nothing.
    """
    spark = docs.sparkSession
    plain = canonical(F.col("text"))
    texts = {r["plain"]: r["id"] for r in known.select(
        F.col("license_id").alias("id"), F.trim(F.regexp_replace(plain, r"[ \n]+", " ")).alias("plain")).collect()}
    called = spark.createDataFrame(list(license_names().items()), "text string, id string")
    names = {r["plain"]: r["id"] for r in called.select("id", F.trim(plain).alias("plain")).collect()}
    wanted = known.select("license_id", digest(plain).alias("digest")).groupBy("digest").agg(
        F.min("license_id").alias("license_id"))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), canonical(text).alias("plain"))
    found = rows.select(
        "id", digest(F.col("plain")).alias("digest"), _notices(F.col("plain"), F.col("text"), texts, names).alias("notices")
    )
    return found.join(F.broadcast(wanted), "digest", "left").select(
        F.col("id").alias(id_col), F.col("digest").alias("text_digest"), "license_id", "notices"
    )
