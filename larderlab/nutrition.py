"""Domain constants and validation rules for the catalogue. All amounts are per 100 g of food."""

# Mapping from each analysed measure to its nutrient name in a data release.
NUTRIENT_NAMES = {
    "calories": "Energy",
    "protein": "Protein",
    "carbohydrates": "Carbohydrate, by difference",
    "fats": "Total lipid (fat)",
    "sugars": "Total Sugars",
    "fiber": "Fiber, total dietary",
}
MEASURES = tuple(NUTRIENT_NAMES)
GRAM_MEASURES = MEASURES[1:]

# Upper bounds per 100 g (kcal for calories, otherwise grams), in the order violations are reported.
LIMITS = {
    "calories": 1000.0,
    "carbohydrates": 100.0,
    "protein": 100.0,
    "fats": 100.0,
    "sugars": 100.0,
    "fiber": 100.0,
}

# Food groups by code. Code 0 marks a category that deliberately has no group.
NO_GROUP = 0
FOOD_GROUPS = {
    1: "Dairy",
    2: "Fruits and Vegetables",
    3: "Meat and Eggs",
    4: "Sugars and Sweets",
    5: "Cereals and Legumes",
    6: "Soups, Mixes, Dressings",
    7: "Drinks",
}

# Heading patterns to strip from ingredient lists, applied in this order.
INGREDIENT_MARKERS = ("INGREDIENTS*: ", "INGREDIENTS: ", "INGREDIENT: ", "MADE FROM: ")

# The ``data_type`` value that identifies branded products.
BRANDED_TYPE = "branded_food"

# Calorie class labels: LOW is at or below the median, HIGH is above it.
LOW, HIGH = "LOW", "HIGH"

# Model feature sets.
MACROS = ("protein", "fats", "carbohydrates")
SUGARS_AND_FIBER = ("sugars", "fiber")
NUTRIENTS = MACROS + SUGARS_AND_FIBER

# General Atwater factors and the kcal-to-kJ conversion factor.
KILOCALORIES_PER_GRAM = {"protein": 4.0, "carbohydrates": 4.0, "fats": 9.0}
KILOJOULES_PER_KILOCALORIE = 4.184

DEFAULT_SEED = 42
FOLDS = 5
