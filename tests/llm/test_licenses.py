"""Licence statements in the forms that texts have them."""

from __future__ import annotations

import random

from civitas.llm.licenses import find_licenses, templates

from .rows import documents, prose


def found_in(spark, statements):
    """The family and place of each statement when it stands between lines of prose."""
    rng = random.Random(41)
    texts = [f"{prose(rng, 12)}\n{s}\n{prose(rng, 12)}" for s in statements] + [prose(rng, 20) for _ in range(60)]
    return {r["statement"]: (r["family"], r["paragraph"]) for r in find_licenses(documents(spark, texts)).collect()}


def test_names_and_wrapped_lines(spark):
    said = {"Released under the Apache-2.0.": "apache", "This project is released under GPL-3.0-or-later": "gpl", "Distributed under the terms of the GNU GPL v3.": "gpl",
            "CC-BY-SA-4.0": "cc-by-sa",
            "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:": "bsd",
            "# Licensed under the Apache\n# License, Version 2.0": "apache", "All rights\nreserved.": "proprietary"}
    assert found_in(spark, said) == {s: (family, 1) for s, family in said.items()}


def test_every_template_is_found(spark):
    said = {r["paragraph"]: r["family"] for r in templates(spark).collect()}
    assert found_in(spark, said) == {s: (family, 1) for s, family in said.items()}


def test_further_versions_families_and_languages(spark):
    said = {"SPDX-License-Identifier: GPL-2.0-only": "gpl", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl", "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
            "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "Licensed under GPLv2.": "gpl", "Licensed under GPL-2.0.": "gpl",
            "Licensed under CC BY-NC 3.0.": "cc-by-nc", "© 2019 Alle Rechte vorbehalten.": "proprietary", "Copyright 2020. Tous droits réservés.": "proprietary",
            "Todos los derechos reservados, 2021.": "proprietary", "Veröffentlicht unter der MIT-Lizenz.": "mit", "Publié sous la licence GPLv3.": "gpl"}
    assert found_in(spark, said) == {s: (family, 1) for s, family in said.items()}


def test_wordings_that_the_model_never_saw(spark):
    wordings = ["You may use this file under the {}.", "The source code is published under the {} as well.", "Our data set is available under the {} from today.", "It is covered by the license {}."]
    names = {"Apache License 2.0": "apache", "MIT License": "mit", "BSD 2-Clause License": "bsd", "GPL-3.0": "gpl", "GNU Lesser General Public License": "lgpl",
             "AGPLv3": "agpl", "Mozilla Public License 1.1": "mpl", "Eclipse Public License 1.0": "epl", "CC BY 3.0": "cc-by", "CC BY-SA 2.5": "cc-by-sa"}
    said = {w.format(name): family for w in wordings for name, family in names.items()}
    found = found_in(spark, said)
    families = {s: found.get(s, ("missing", 0))[0] for s in said}
    wrong = {s: f for s, f in families.items() if f != said[s]}
    assert len(wrong) <= len(said) // 10, wrong
    assert set(wrong.values()) <= {"unknown", "missing"}


def test_words_of_licensing_that_license_nothing(spark):
    said = ["The taxi licence costs more this year.", "Der Wagen fährt mit Lizenz des Amtes.", "He lost his pilot license in May.", "SPDX-License-Identifier: Foo-Bar",
            "La licencia de pesca vence en junio.", "The Apache helicopter landed with permission."]
    assert {family for family, _ in found_in(spark, said).values()} <= {"unknown"}
