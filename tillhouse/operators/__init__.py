"""DataFrame transformations.

``columns``, ``joins``, ``ordering``, ``quantiles``, ``temporal`` and ``components`` are generic
building blocks that tolerate heavy skew, such as one key holding a third of the rows. The other
modules use them to implement the retail business logic.
"""
