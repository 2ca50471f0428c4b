"""Generic DataFrame operators. They take column names as arguments and know
nothing about hospitals; the healthcare model in ``carelake.plans`` is built
from them."""
