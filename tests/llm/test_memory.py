import pyarrow as pa
import pyarrow.compute as pc
import pytest

from matinee.llm.kernels.memory import run_with_system_allocator


def test_result_uses_system_memory_pool_and_remains_valid_after_call():
    texts = pa.array(["word"] * 10_000)
    bytes_before = pa.system_memory_pool().total_bytes_allocated()
    result = run_with_system_allocator(pc.ascii_upper, texts)
    assert pa.system_memory_pool().total_bytes_allocated() - bytes_before >= 40_000
    assert result.to_pylist() == ["WORD"] * 10_000


def test_restores_default_allocator_on_error():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(pa.ArrowNotImplementedError):
        run_with_system_allocator(pc.ascii_upper, pa.array([1]))
    assert pa.default_memory_pool().backend_name == original_backend
