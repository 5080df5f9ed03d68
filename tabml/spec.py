"""Column roles of a classification table.

A ``FeatureSpec`` names the key, the label, the numeric and categorical
feature columns, the columns imputed with their mean and the constant fills.
Operators take their column names from it, so nothing below is tied to one
dataset; ``PASSENGERS`` is the preset for the passenger-survival tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSpec:
    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    impute_mean: tuple[str, ...] = ()
    constants: dict[str, object] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def index_col(self, c: str) -> str:
        return f"{c}_index"

    def vector_col(self, c: str) -> str:
        return f"{c}_vec"


# The passenger preset: five numeric inputs, three categories, two
# mean-filled columns, a port default and the raw text columns not used.
PASSENGERS = FeatureSpec(
    key="PassengerId",
    label="Survived",
    numeric=("Age", "Fare", "Pclass", "FamilySize", "IsAlone"),
    categorical=("Sex", "Embarked", "Title"),
    impute_mean=("Age", "Fare"),
    constants={"Embarked": "S"},
    dropped=("Name", "Ticket", "Cabin"),
)

# Processed passenger table: the columns a prepared row carries, in order.
PROCESSED_COLUMNS = (
    "PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch",
    "Fare", "Embarked", "FamilySize", "IsAlone", "Title",
)

# The ten fields of a scoring record.
RECORD_COLUMNS = (
    "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    "FamilySize", "IsAlone", "Title",
)
