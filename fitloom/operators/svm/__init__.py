"""Linear and kernel SVM and logistic regression classifiers, trained to a specified tolerance.

Each model minimises |w|^2 / 2 + C * (summed loss), with an unpenalised bias. `training` deduplicates rows into
distinct points and runs the training passes, `centres` selects the kernel centres, and `newton`
determines what each pass computes.
"""

from fitloom.operators.svm.newton import Classifier, Solution
from fitloom.operators.svm.training import fit_classifiers

__all__ = ["Classifier", "Solution", "fit_classifiers"]
