from lodestar.llm import licenses


def test_spellings_copyright_lines_and_odd_texts(spark):
    mit = next(text for name, text in licenses.KNOWN if name == "MIT")
    rows = [(1, "Copyright (c) 2031 Some One\n\n" + mit.upper().replace("\n", "  \n")),  # made-up holder
            (2, "Some text.\nReleased under the M.I.T. licence"), (3, "Intro\nPublished under the MIT Licence!\nEnd"),
            (4, None), (5, ""), (6, "This work is licensed under the GNU General Public License, version 3."),
            (7, "Licensed under the Apache License, v2.0"), (7, "All rights reserved."), (None, "All rights reserved")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(licenses.KNOWN, "license string, text string")
    got = {r[0]: (r[1], r[2]) for r in licenses.license_scan(df, known).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []),
                   6: ("GPL-3.0", ["GPL-3.0"]), 7: ("Apache-2.0", ["Apache-2.0", "proprietary"]),
                   None: ("proprietary", ["proprietary"])}


def test_every_spelling_of_every_notice(spark):
    swaps = [("Licensed under", [f"{verb} under" for verb in ("Released", "Distributed", "Available", "Published")]),
             ("Released under", [f"{verb} under" for verb in ("Licensed", "Distributed", "Available", "Published")]),
             ("License", ["Licence"]), (", version ", [" v", " "]), ("GNU General Public License", ["GNU GPL"]),
             ("CC BY", ["Creative Commons Attribution"]), ("-NC", ["-NonCommercial"]), ("-SA", ["-ShareAlike"])]
    rows = []
    for name, text in licenses.KNOWN:
        if len(text) < 100:
            forms = {text}
            for old, new in swaps:
                forms |= {form.replace(old, other) for form in forms for other in new}
            rows += [(form, name) for form in sorted(forms)]
    df = spark.createDataFrame(rows, "doc_id string, name string")
    known = spark.createDataFrame(licenses.KNOWN, "license string, text string")
    got = {r[0]: (r[1], r[2]) for r in licenses.license_scan(df, known, "doc_id").collect()}
    assert "Released under the GNU GPL v3." in got
    assert got == {form: (name, [name]) for form, name in rows}


def test_files_as_published(spark):
    body = {name: text for name, text in reversed(licenses.KNOWN) if len(text) > 100}
    long = {name: text for name, text in licenses.known_licenses() if name not in dict(licenses.KNOWN)}
    apache = next(text for name, text in licenses.known_licenses() if name == "Apache-2.0" and len(text) > 1000)
    claim = "Copyright (c) 2031, Some One"  # made-up holder
    rows = [("mit", f"MIT License\n\n{claim}\n\n{body['MIT']}\n", "MIT", []),
            ("mit2", f"The MIT License (MIT)\n{claim}\n{body['MIT']}", "MIT", []),
            ("isc", f"ISC License\n\n{claim}\n\n{body['ISC']}", "ISC", []),
            ("bsd2", f"BSD 2-Clause License\n\n{claim}\n\n{body['BSD-2-Clause']}", "BSD-2-Clause", []),
            ("bsd3", f"BSD 3-Clause License\n\n{claim}\nAll rights reserved.\n\n{body['BSD-3-Clause']}", "BSD-3-Clause",
             ["proprietary"]),
            ("bsd", f"{claim}. All rights reserved.\n\n" + body["BSD-3-Clause"].replace("the copyright holder nor", "Some One nor"),
             "BSD-3-Clause", ["proprietary"]),
            ("undated", f"Copyright (c) Some One.\nAll rights reserved.\n\n{body['BSD-2-Clause']}", "BSD-2-Clause", ["proprietary"]),
            ("line", f"Some text.\n{claim}. All rights reserved.", None, ["proprietary"]),
            ("apache", apache.replace("Copyright [yyyy] [name of copyright owner]", claim), "Apache-2.0", []),
            ("terms", apache[:apache.index("APPENDIX")], "Apache-2.0", [])]
    rows += [(name, text, name, ["proprietary"] if name == "MPL-1.1" else []) for name, text in long.items()]  # in its exhibit
    assert {"LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(long)
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id string, text string")
    known = spark.createDataFrame(licenses.known_licenses(), "license string, text string")
    got = {r[0]: (r[1], r[2]) for r in licenses.license_scan(df, known).collect()}
    assert got == {key: (license, notices) for key, _, license, notices in rows}
