"""Tests that each package imports only from its own layer or lower layers."""

import re
from pathlib import Path

import tickerloom

LAYER_ORDER = (
    "schemas session functions operators sources market news learning streaming jobs plans cli"
).split()


def test_no_module_imports_from_higher_layer():
    root = Path(tickerloom.__file__).parent
    for level, layer in enumerate(LAYER_ORDER):
        for module in (*root.glob(f"{layer}.py"), *root.glob(f"{layer}/*.py")):
            deps = re.findall(
                r"^from tickerloom\.(\w+)", module.read_text("utf-8"), re.MULTILINE
            )
            assert set(deps) <= set(LAYER_ORDER[: level + 1]), module


def test_no_other_package_depends_on_llm_package():
    root = Path(tickerloom.__file__).parent
    modules = (module for module in root.rglob("*.py") if module.parent.name != "llm")
    assert not [
        module for module in modules if "tickerloom.llm" in module.read_text("utf-8")
    ]
