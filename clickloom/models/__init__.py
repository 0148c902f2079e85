"""Click model architectures, their weights and distributed scoring."""

from clickloom.models.din import Din, Interest
from clickloom.models.model import Model
from clickloom.models.wide_deep import WideDeep
from clickloom.models.wide_din import WideDin

__all__ = ["Din", "Interest", "Model", "WideDeep", "WideDin"]
