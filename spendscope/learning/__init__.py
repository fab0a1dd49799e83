"""Training and evaluation of classifiers that detect vaccine purchases from categorical features."""
